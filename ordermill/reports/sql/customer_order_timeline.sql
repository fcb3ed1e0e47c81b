SELECT order_id, customer_id, ordered_at,
    row_number() OVER history AS order_number,
    (ordered_at::DATE - lag(ordered_at::DATE) OVER history)::INTEGER AS days_since_previous,
    sum(coalesce(total_amount, 0)) OVER history AS spent_so_far,
    count(*) OVER last_30_days AS orders_30d,
    sum(coalesce(total_amount, 0)) OVER last_30_days AS spent_30d
FROM shop_orders
WHERE status = 'completed' AND customer_id IS NOT NULL AND ordered_at IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY ordered_at, order_id),
    last_30_days AS (
        PARTITION BY customer_id ORDER BY epoch_us(ordered_at)
        RANGE BETWEEN 720 * 3600000000 - 1 PRECEDING AND CURRENT ROW
    )
