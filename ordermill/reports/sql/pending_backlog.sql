WITH calendar AS (
    SELECT unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY))
        ::DATE AS backlog_date
    FROM order_changes
), states AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS ended
    FROM (
        SELECT * FROM order_changes
        UNION ALL BY NAME
        SELECT *, 'insert' AS op, TIMESTAMP '-infinity' AS changed_at FROM shop_orders
    )
    QUALIFY status = 'pending' AND op <> 'delete'
)
SELECT backlog_date, count(order_id) AS pending_orders,
    coalesce(sum(total_amount), 0) AS pending_amount,
    count(*) FILTER (backlog_date - ordered_at::DATE > 7) AS older_than_week
FROM calendar
LEFT JOIN states
    ON changed_at::DATE <= backlog_date AND coalesce(ended::DATE, DATE 'infinity') > backlog_date
GROUP BY backlog_date
