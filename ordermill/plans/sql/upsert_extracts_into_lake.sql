WITH stored AS (
    SELECT * FROM lake_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY processed_at DESC) = 1
), winning_pulls AS (
    SELECT e.* REPLACE (try_cast(e.total_amount AS DECIMAL(12, 2)) AS total_amount)
    FROM order_extracts e
    ANTI JOIN stored s ON s.order_id = e.order_id AND s.processed_at::DATE > e.extracted_on
    QUALIFY row_number() OVER (PARTITION BY e.order_id ORDER BY e.extracted_on DESC) = 1
), merged AS (
    SELECT *, 'lake' AS origin FROM stored ANTI JOIN winning_pulls USING (order_id)
    UNION ALL BY NAME
    SELECT *, 'extract' AS origin
    FROM winning_pulls
    WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL AND full_name <> ''
        AND status = 'completed' AND total_amount >= 0
)
SELECT order_id, customer_id, full_name, country, ordered_at, status, total_amount, origin,
    strftime(ordered_at, 'raw/orders/year=%Y/month=%m/day=01') AS partition_path
FROM merged
