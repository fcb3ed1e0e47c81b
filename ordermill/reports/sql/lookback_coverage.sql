WITH judged AS (
    SELECT days_back, order_id, ordered_at,
        ordered_at >= changed_at::DATE + 1 - days_back AS is_caught
    FROM (SELECT unnest([1, 3, 7, 14, 30, 60, 90, 180, 365]) AS days_back)
    LEFT JOIN (SELECT DISTINCT * FROM order_changes WHERE op <> 'delete') ON true
)
SELECT days_back,
    count(*) FILTER (is_caught) AS caught,
    count(*) FILTER (NOT is_caught) AS missed,
    count(DISTINCT order_id) FILTER (NOT is_caught) AS missed_orders,
    count(DISTINCT date_trunc('month', ordered_at)) FILTER (NOT is_caught) AS missed_months,
    caught / nullif(caught + missed, 0) AS caught_share
FROM judged
GROUP BY days_back
