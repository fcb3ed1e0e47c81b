WITH latest AS (
    SELECT customer_id, op
    FROM customer_changes
    QUALIFY
        row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT order_id, customer_id,
    CASE WHEN op IS DISTINCT FROM 'delete' THEN full_name END AS full_name,
    CASE WHEN op IS DISTINCT FROM 'delete' THEN country END AS country,
    ordered_at, status, total_amount, processed_at, op IS NOT DISTINCT FROM 'delete' AS erased
FROM lake_orders LEFT JOIN latest USING (customer_id)
