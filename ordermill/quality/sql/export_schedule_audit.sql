WITH writers AS (
    SELECT * REPLACE (coalesce(days_back, 30) AS days_back, coalesce(env, 'dev') AS env)
    FROM export_runs
    WHERE dry_run IS NOT TRUE
), written AS (
    SELECT env, strftime(ordered_at, '%Y-%m') AS month, run_id, order_id, total_amount,
        first_value(run_id) OVER (PARTITION BY env, month ORDER BY started_at DESC, run_id DESC)
            AS last_run_id
    FROM shop_orders
    JOIN shop_customers USING (customer_id)
    JOIN writers ON ordered_at < started_at AND started_at::DATE - ordered_at::DATE <= days_back
    WHERE env IN ('dev', 'staging', 'prod') AND days_back > 0
        AND status = 'completed' AND total_amount >= 0 AND full_name <> ''
        AND (coalesce(len(countries), 0) = 0 OR list_contains(countries, country))
)
SELECT env, month, last_run_id,
    count(*) FILTER (run_id = last_run_id) AS row_count,
    sum(total_amount) FILTER (run_id = last_run_id) AS revenue,
    count(DISTINCT run_id) AS writes,
    count(DISTINCT order_id) - row_count AS rows_lost
FROM written
GROUP BY env, month, last_run_id
