WITH daily AS (
    SELECT country, ordered_at::DATE AS day, count(*) AS orders, sum(total_amount) AS revenue
    FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
    WHERE status = 'completed' AND ordered_at IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT country, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS order_date
    FROM daily
    GROUP BY country
)
SELECT c.country, order_date,
    coalesce(sum(d.orders) FILTER (day = order_date), 0)::BIGINT AS orders,
    coalesce(sum(d.revenue) FILTER (day = order_date), 0) AS revenue,
    coalesce(sum(d.revenue) FILTER (day > order_date - 7), 0) AS revenue_7d,
    coalesce(sum(d.revenue) FILTER (day > order_date - 30), 0) AS revenue_30d,
    coalesce(sum(d.revenue) FILTER (day >= date_trunc('month', order_date)), 0)
        AS revenue_month_to_date
FROM calendar c
LEFT JOIN daily d
    ON d.country IS NOT DISTINCT FROM c.country AND day BETWEEN order_date - 31 AND order_date
GROUP BY c.country, order_date
