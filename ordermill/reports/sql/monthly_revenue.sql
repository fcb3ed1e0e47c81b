-- Growth is worked out in whole cents, because DuckDB divides decimals as doubles.
WITH months AS (
    SELECT strftime(ordered_at, '%Y-%m') AS month, sum(total_amount) AS revenue, count(*) AS orders
    FROM shop_orders
    WHERE status = 'completed'
    GROUP BY ALL
), cents AS (
    SELECT *,
        (100 * lag(revenue) OVER (ORDER BY month NULLS LAST))::HUGEINT AS base,
        (100 * revenue)::HUGEINT - base AS change
    FROM months
)
SELECT month, revenue, orders,
    (sign(change) * sign(base) * ((2000 * abs(change) + abs(base)) // nullif(2 * abs(base), 0)))
        ::DECIMAL(25, 0) * 0.1 AS mom_growth_pct
FROM cents
ORDER BY month NULLS LAST
