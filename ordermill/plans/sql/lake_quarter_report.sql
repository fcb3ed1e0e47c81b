WITH quarter AS (
    SELECT * FROM lake_orders
    WHERE ordered_at::DATE BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY processed_at DESC) = 1
)
SELECT strftime(ordered_at, '%Y-%m') AS month, country,
    CASE WHEN total_amount >= 1000 THEN 'XL' WHEN total_amount >= 500 THEN 'L'
        WHEN total_amount >= 100 THEN 'M' ELSE 'S' END AS order_size_label,
    count(*) AS orders, count(DISTINCT customer_id) AS customers, sum(total_amount) AS revenue
FROM quarter
GROUP BY 1, 2, 3
