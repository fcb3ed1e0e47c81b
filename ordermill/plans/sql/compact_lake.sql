WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY processed_at DESC) = 1 AS kept
    FROM lake_orders
)
SELECT strftime(ordered_at, 'raw/orders/year=%Y/month=%m/day=01') AS partition_path,
    count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
    coalesce(sum(total_amount) FILTER (kept), 0) AS revenue_after
FROM marked
GROUP BY partition_path
