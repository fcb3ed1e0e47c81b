SELECT order_id, ordered_at,
    strftime(ordered_at, 'raw/orders/year=%Y/month=%m/day=%d') AS partition_path
FROM shop_orders
