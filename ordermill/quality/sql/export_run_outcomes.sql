WITH requests AS (
    SELECT * REPLACE (coalesce(days_back, 30) AS days_back),
        coalesce(env, 'dev') IN ('dev', 'staging', 'prod') AS known_env
    FROM export_runs
), extracted AS (
    SELECT run_id, ordered_at,
        status = 'completed' AND total_amount >= 0 AND full_name <> ''
            AND (coalesce(len(countries), 0) = 0 OR list_contains(countries, country)) AS ready
    FROM shop_orders
    LEFT JOIN shop_customers USING (customer_id)
    JOIN requests ON ordered_at < started_at AND started_at::DATE - ordered_at::DATE <= days_back
    WHERE known_env AND days_back > 0
)
SELECT run_id,
    CASE WHEN NOT known_env THEN 'bad_env' WHEN days_back <= 0 THEN 'bad_days'
        WHEN count(ordered_at) = 0 THEN 'no_orders'
        WHEN count(*) FILTER (ready) = 0 THEN 'none_ready'
        WHEN dry_run THEN 'dry_run' ELSE 'written' END AS outcome,
    CASE WHEN NOT known_env THEN 2 WHEN days_back <= 0 THEN 1 ELSE 0 END AS exit_code,
    count(ordered_at) AS rows_extracted,
    count(*) FILTER (ready) AS rows_ready,
    count(DISTINCT date_trunc('month', ordered_at)) FILTER (ready) AS months_ready
FROM requests LEFT JOIN extracted USING (run_id)
GROUP BY run_id, known_env, days_back, dry_run
