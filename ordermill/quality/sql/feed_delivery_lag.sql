WITH lags AS (
    SELECT DISTINCT change_id, changed_at::DATE AS change_date,
        ceil((epoch_us(received_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS seconds
    FROM order_changes
)
SELECT change_date, count(*) AS changes, count(*) FILTER (seconds > 3600) AS late_changes,
    list_sort(list(seconds))[(50 * changes + 99) // 100] AS median_seconds,
    list_sort(list(seconds))[(99 * changes + 99) // 100] AS p99_seconds,
    max(seconds) AS max_seconds
FROM lags
GROUP BY change_date
