WITH moves AS (
    SELECT customer_id, changed_at, CASE WHEN op <> 'delete' THEN country END AS country
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT strftime(o.ordered_at, '%Y-%m') AS month, m.country, count(*) AS orders,
    coalesce(sum(o.total_amount), 0) AS revenue,
    count(*) FILTER (m.country IS DISTINCT FROM c.country) AS moved_orders
FROM shop_orders o
ASOF LEFT JOIN moves m ON m.customer_id = o.customer_id AND m.changed_at <= o.ordered_at
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
WHERE o.status = 'completed' AND o.ordered_at IS NOT NULL
GROUP BY 1, 2
