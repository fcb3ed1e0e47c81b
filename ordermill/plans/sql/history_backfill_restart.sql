SELECT strftime(ordered_at, 'raw/orders/year=%Y/month=%m/day=01') AS partition_path,
    count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
    count(*) FILTER (total_amount > 500) AS high_value_rows, sum(total_amount) AS revenue
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE status = 'completed' AND total_amount >= 0 AND full_name <> '' AND ordered_at IS NOT NULL
GROUP BY partition_path
