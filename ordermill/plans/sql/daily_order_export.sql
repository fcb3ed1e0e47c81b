-- Every column but processed_at, which is the moment of the run.
SELECT order_id, customer_id, full_name, country, ordered_at, status, total_amount,
    'OK' AS validation_status,
    CASE WHEN total_amount >= 1000 THEN 'XL' WHEN total_amount >= 500 THEN 'L'
        WHEN total_amount >= 100 THEN 'M' ELSE 'S' END AS order_size_label,
    year(ordered_at)::INTEGER AS year, month(ordered_at)::INTEGER AS month,
    total_amount > 500 AS is_high_value,
    strftime(ordered_at, 'raw/orders/year=%Y/month=%m/day=01') AS partition_path
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE status = 'completed' AND total_amount >= 0 AND full_name <> ''
    AND ordered_at >= DATE '2026-06-29'
