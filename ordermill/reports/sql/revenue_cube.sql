WITH published AS (
    SELECT strftime(ordered_at, '%Y-%m') AS month, country, customer_id, total_amount,
        CASE WHEN total_amount >= 1000 THEN 'XL' WHEN total_amount >= 500 THEN 'L'
            WHEN total_amount >= 100 THEN 'M' ELSE 'S' END AS order_size_label
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE status = 'completed' AND total_amount >= 0 AND full_name <> '' AND ordered_at IS NOT NULL
)
SELECT grouping(month, country, order_size_label)::INTEGER AS rollup_level,
    month, country, order_size_label,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (total_amount > 500) AS high_value_orders,
    sum(total_amount) AS revenue
FROM published
GROUP BY CUBE (month, country, order_size_label)
HAVING count(*) > 0
