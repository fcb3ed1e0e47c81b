WITH judged AS (
    SELECT ordered_at::DATE AS order_date, status, full_name <> '' AND total_amount >= 0
        AND status IN ('completed', 'pending', 'cancelled', 'refunded') AS valid
    FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
    WHERE ordered_at IS NOT NULL
)
SELECT order_date, count(*) AS orders, count(*) FILTER (valid IS NOT TRUE) AS invalid_orders,
    4 * invalid_orders <= count(*) AS passed,
    CASE WHEN passed THEN count(*) FILTER (valid AND status = 'completed') ELSE 0 END
        AS rows_published,
    CASE WHEN passed THEN 0 ELSE count(*) END AS rows_held
FROM judged
GROUP BY order_date
