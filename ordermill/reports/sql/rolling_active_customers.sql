WITH visits AS (
    SELECT customer_id, ordered_at::DATE AS day, min(day) OVER (PARTITION BY customer_id) AS debut
    FROM shop_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY 1, 2
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS order_date
    FROM visits
)
SELECT order_date,
    count(DISTINCT customer_id) FILTER (debut = order_date) AS new_buyers,
    count(DISTINCT customer_id) FILTER (day = order_date) AS buyers_1d,
    count(DISTINCT customer_id) FILTER (day > order_date - 7) AS buyers_7d,
    count(DISTINCT customer_id) AS buyers_30d
FROM calendar LEFT JOIN visits ON day BETWEEN order_date - 29 AND order_date
GROUP BY order_date
