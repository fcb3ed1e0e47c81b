WITH counts AS (
    SELECT ordered_at::DATE AS order_date, count(*) AS orders FROM shop_orders GROUP BY ALL
), days AS (
    SELECT order_date, coalesce(orders, 0) AS orders
    FROM (
        SELECT unnest(generate_series(min(order_date), DATE '2026-07-28', INTERVAL 1 DAY))::DATE
            AS order_date
        FROM counts
    ) LEFT JOIN counts USING (order_date)
)
SELECT d.order_date, d.orders, median(earlier.orders)::DOUBLE AS usual_orders,
    CASE WHEN usual_orders < 3 THEN 'too_few' WHEN d.orders > 2 * usual_orders THEN 'spike'
        WHEN d.orders < usual_orders / 2 THEN 'drop' ELSE 'normal' END AS verdict
FROM days d
JOIN days earlier ON d.order_date - earlier.order_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY d.order_date, d.orders
HAVING count(*) = 8
