WITH sorted AS (
    SELECT country, year(ordered_at)::INTEGER AS year, count(*) AS orders,
        list(total_amount ORDER BY total_amount) AS amounts
    FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
    WHERE status = 'completed' AND ordered_at IS NOT NULL AND total_amount >= 0
    GROUP BY ALL
)
SELECT country, year, orders,
    amounts[(25 * orders + 99) // 100] AS p25,
    amounts[(50 * orders + 99) // 100] AS p50,
    amounts[(75 * orders + 99) // 100] AS p75,
    amounts[(90 * orders + 99) // 100] AS p90,
    amounts[(99 * orders + 99) // 100] AS p99
FROM sorted
