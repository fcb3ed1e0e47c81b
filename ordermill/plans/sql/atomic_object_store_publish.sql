SELECT strftime(ordered_at, '%Y-%m') AS month,
    CASE WHEN ordered_at < DATE '2026-06-01' THEN 'history' ELSE 'refresh' END AS release,
    count(*) AS row_count, sum(total_amount) AS revenue
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE status = 'completed' AND total_amount >= 0 AND full_name <> '' AND ordered_at IS NOT NULL
GROUP BY 1, 2
