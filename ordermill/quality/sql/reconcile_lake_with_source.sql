WITH expected AS (
    SELECT *
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE status = 'completed' AND total_amount >= 0 AND full_name <> ''
        AND date_trunc('month', ordered_at)
            IN (SELECT date_trunc('month', ordered_at) FROM lake_orders)
)
SELECT order_id,
    CASE WHEN count(l.order_id) = 0 THEN 'missing'
        WHEN count(e.order_id) = 0 THEN 'stale'
        WHEN count(l.order_id) > 1 THEN 'repeated'
        WHEN bool_or(
            l.customer_id <> e.customer_id OR l.ordered_at <> e.ordered_at
            OR l.status <> e.status OR l.total_amount <> e.total_amount
            OR l.full_name IS DISTINCT FROM e.full_name OR l.country IS DISTINCT FROM e.country
        ) THEN 'different' END AS finding,
    count(l.order_id) AS lake_rows,
    coalesce(sum(l.total_amount), 0) - coalesce(max(e.total_amount), 0) AS amount_gap
FROM lake_orders l FULL JOIN expected e USING (order_id)
GROUP BY order_id
HAVING finding IS NOT NULL
