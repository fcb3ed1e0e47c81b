WITH inserts AS (
    SELECT DISTINCT *, received_at > changed_at + INTERVAL 1 HOUR AS late
    FROM order_changes
    WHERE op = 'insert'
)
SELECT date_trunc('hour', changed_at) AS hour_start,
    count(*) FILTER (NOT late) AS orders,
    coalesce(sum(total_amount) FILTER (NOT late AND total_amount > 0), 0) AS amount_sum,
    count(*) FILTER (NOT late AND total_amount > 500) AS high_value_orders,
    count(*) FILTER (late) AS late_orders
FROM inserts
GROUP BY hour_start
