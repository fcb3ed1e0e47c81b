WITH priced AS (
    SELECT strftime(ordered_at, '%Y-%m') AS month, total_amount
    FROM shop_orders
    WHERE ordered_at IS NOT NULL AND total_amount IS NOT NULL
), pairs AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS previous_month,
        count(*) AS orders, lag(count(*)) OVER (ORDER BY month) AS previous_orders
    FROM priced
    GROUP BY month
), gaps AS (
    SELECT p.*,
        count(*) FILTER (o.month = p.month) OVER up_to / p.orders
            - count(*) FILTER (o.month <> p.month) OVER up_to / p.previous_orders AS gap
    FROM pairs p JOIN priced o ON o.month BETWEEN p.previous_month AND p.month
    WINDOW up_to AS (PARTITION BY p.month ORDER BY o.total_amount)
)
SELECT month, previous_month, orders, previous_orders, max(abs(gap)) AS max_gap
FROM gaps
GROUP BY ALL
