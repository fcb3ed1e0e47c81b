WITH sides AS (
    SELECT *, 'before' AS side FROM shop_orders
    UNION ALL BY NAME
    SELECT *, 'after' AS side FROM shop_orders ANTI JOIN order_changes USING (order_id)
    UNION ALL BY NAME
    SELECT order_id, customer_id, ordered_at, status, total_amount, 'after' AS side
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND op <> 'delete'
), versions AS (
    SELECT order_id, customer_id, ordered_at, total_amount,
        bool_or(side = 'before') AS was_there, bool_or(side = 'after') AS is_there
    FROM sides JOIN shop_customers USING (customer_id)
    WHERE status = 'completed' AND total_amount >= 0 AND full_name <> '' AND ordered_at IS NOT NULL
    GROUP BY ALL
)
SELECT strftime(ordered_at, '%Y-%m') AS month,
    CASE WHEN NOT bool_or(was_there) THEN 'created' WHEN NOT bool_or(is_there) THEN 'removed'
        WHEN bool_and(was_there AND is_there) THEN 'kept' ELSE 'rewritten' END AS action,
    count(*) FILTER (was_there) AS rows_before,
    count(*) FILTER (is_there) AS rows_after,
    coalesce(sum(total_amount) FILTER (is_there), 0) AS revenue_after
FROM versions
GROUP BY month
