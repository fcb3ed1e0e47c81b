WITH marked AS (
    SELECT order_id, customer_id, ordered_at, total_amount,
        lag(order_id) OVER same AS previous_order_id,
        coalesce(ordered_at <= lag(ordered_at) OVER same + INTERVAL 600 SECOND, false) AS repeats
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL AND total_amount > 0
    WINDOW same AS (PARTITION BY customer_id, total_amount ORDER BY ordered_at, order_id)
), chained AS (
    SELECT *, count(*) FILTER (NOT repeats) OVER same AS chain
    FROM marked
    WINDOW same AS (PARTITION BY customer_id, total_amount ORDER BY ordered_at, order_id)
)
SELECT order_id, customer_id, ordered_at, total_amount, previous_order_id,
    first_value(order_id) OVER (
        PARTITION BY customer_id, total_amount, chain ORDER BY ordered_at, order_id
    ) AS original_order_id
FROM chained
QUALIFY repeats
