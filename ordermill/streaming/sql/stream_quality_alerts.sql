WITH judged AS (
    SELECT time_bucket(INTERVAL 6 HOUR, changed_at) - to_hours(unnest([0, 6, 12, 18]))
            AS window_start,
        full_name <> '' AND total_amount >= 0
            AND status IN ('completed', 'pending', 'cancelled', 'refunded') AS valid
    FROM (SELECT DISTINCT * FROM order_changes WHERE op <> 'delete')
    LEFT JOIN shop_customers USING (customer_id)
)
SELECT window_start, count(*) AS changes, count(*) FILTER (valid IS NOT TRUE) AS invalid_changes,
    changes >= 10 AND 4 * invalid_changes > changes AS alert
FROM judged
GROUP BY window_start
