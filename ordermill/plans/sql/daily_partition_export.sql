SELECT strftime(ordered_at, 'raw/orders/year=%Y/month=%m/day=%d') AS partition_path,
    count(*) AS row_count, sum(total_amount) AS amount_sum,
    min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at
FROM shop_orders
WHERE ordered_at IS NOT NULL
GROUP BY partition_path
