WITH exported AS (
    SELECT order_id, customer_id, full_name, country, ordered_at, status, total_amount,
        strftime(ordered_at, 'raw/orders/year=%Y/month=%m/day=01') AS partition_path
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE status = 'completed' AND total_amount >= 0 AND full_name <> ''
        AND ordered_at >= DATE '2026-06-01'
), stored AS (
    SELECT order_id, customer_id, full_name, country, ordered_at, status, total_amount,
        strftime(ordered_at, 'raw/orders/year=%Y/month=%m/day=01') AS partition_path
    FROM lake_orders
)
SELECT *, true AS refreshed FROM exported
UNION ALL
SELECT *, false FROM stored ANTI JOIN exported USING (partition_path)
