WITH states AS (
    SELECT DISTINCT order_id, changed_at, change_id,
        CASE WHEN op = 'delete' THEN '(deleted)' ELSE coalesce(status, '(none)') END AS state
    FROM order_changes
), stays AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY order_id ORDER BY changed_at, change_id)
), moves AS (
    SELECT state AS from_state, lead(state) OVER log AS to_state,
        epoch_us(lead(changed_at) OVER log) - epoch_us(changed_at) AS micros
    FROM stays
    WINDOW log AS (PARTITION BY order_id ORDER BY changed_at, change_id)
)
SELECT from_state, to_state, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS share,
    sum(micros) / 1e6 / count(*) AS mean_seconds, median(micros) / 1e6 AS median_seconds
FROM moves
WHERE to_state IS NOT NULL
GROUP BY from_state, to_state
