WITH judged AS (
    SELECT DISTINCT customer_id, ordered_at, count(*) OVER so_far AS orders,
        orders > 2 AND coalesce(
            sum(total_amount) OVER so_far >= 500.005 * count(total_amount) OVER so_far, false
        ) AS vip
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE status = 'completed' AND ordered_at IS NOT NULL
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY ordered_at)
)
SELECT customer_id, ordered_at AS vip_from,
    min(ordered_at) FILTER (NOT vip) OVER (PARTITION BY customer_id ORDER BY ordered_at DESC)
        AS vip_to,
    orders AS orders_at_start
FROM judged
QUALIFY vip AND NOT lag(vip, 1, false) OVER (PARTITION BY customer_id ORDER BY ordered_at)
