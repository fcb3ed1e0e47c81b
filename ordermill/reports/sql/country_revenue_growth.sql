WITH months AS (
    SELECT country, date_trunc('month', ordered_at) AS start, count(*) AS orders,
        sum(total_amount) AS revenue, (100 * sum(total_amount))::HUGEINT AS cents
    FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
    WHERE status = 'completed' AND ordered_at IS NOT NULL
    GROUP BY ALL
), bases AS (
    SELECT m.*, y.cents AS year_ago,
        lag(m.cents) OVER (PARTITION BY m.country ORDER BY m.start) AS previous
    FROM months m
    LEFT JOIN months y
        ON y.country IS NOT DISTINCT FROM m.country AND y.start = m.start - INTERVAL 12 MONTH
)
SELECT country, strftime(start, '%Y-%m') AS month, orders, revenue,
    (sign(cents - previous) * sign(previous)
        * ((2000 * abs(cents - previous) + abs(previous)) // nullif(2 * abs(previous), 0)))
        ::DECIMAL(25, 0) * 0.1 AS mom_growth_pct,
    (sign(cents - year_ago) * sign(year_ago)
        * ((2000 * abs(cents - year_ago) + abs(year_ago)) // nullif(2 * abs(year_ago), 0)))
        ::DECIMAL(25, 0) * 0.1 AS yoy_growth_pct,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY start), 0)::DOUBLE AS month_share
FROM bases
