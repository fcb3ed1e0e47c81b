WITH marked AS (
    SELECT *, ordered_at > lag(ordered_at) OVER own + INTERVAL 30 MINUTE AS after_pause
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
    WINDOW own AS (PARTITION BY customer_id ORDER BY ordered_at)
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY ordered_at) AS pauses
    FROM marked
)
SELECT customer_id, min(ordered_at) AS session_start, max(ordered_at) AS session_end,
    count(*) AS orders, sum(greatest(total_amount, 0)) AS amount_sum
FROM numbered
GROUP BY customer_id, pauses
