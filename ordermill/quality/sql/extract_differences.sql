WITH pulls AS (
    SELECT extracted_on, row_number() OVER (ORDER BY extracted_on) AS pull
    FROM order_extracts
    GROUP BY extracted_on
), numbered AS (
    SELECT DISTINCT * REPLACE (if(isnan(total_amount), NULL, total_amount) AS total_amount)
    FROM order_extracts JOIN pulls USING (extracted_on)
), compared AS (
    SELECT coalesce(b.pull, a.pull + 1) AS pull, coalesce(b.order_id, a.order_id) AS order_id,
        CASE WHEN a.pull IS NULL THEN 'added' WHEN b.pull IS NULL THEN 'dropped'
            ELSE 'changed' END AS change_kind,
        CASE WHEN change_kind = 'changed' THEN concat_ws(',',
            CASE WHEN a.customer_id IS DISTINCT FROM b.customer_id THEN 'customer_id' END,
            CASE WHEN a.full_name IS DISTINCT FROM b.full_name THEN 'full_name' END,
            CASE WHEN a.country IS DISTINCT FROM b.country THEN 'country' END,
            CASE WHEN a.ordered_at IS DISTINCT FROM b.ordered_at THEN 'ordered_at' END,
            CASE WHEN a.status IS DISTINCT FROM b.status THEN 'status' END,
            CASE WHEN a.total_amount IS DISTINCT FROM b.total_amount THEN 'total_amount' END
        ) END AS changed_columns
    FROM numbered a FULL JOIN numbered b ON b.order_id = a.order_id AND b.pull = a.pull + 1
)
SELECT extracted_on, order_id, change_kind, changed_columns
FROM compared JOIN pulls USING (pull)
WHERE pull > 1 AND changed_columns IS DISTINCT FROM ''
