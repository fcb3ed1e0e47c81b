WITH latest AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
), before AS (
    SELECT order_id, strftime(ordered_at, '%Y-%m') AS month, coalesce(total_amount, 0) AS was
    FROM shop_orders
    WHERE status = 'completed' AND ordered_at IS NOT NULL
), after AS (
    SELECT order_id, month, was AS becomes FROM before ANTI JOIN latest USING (order_id)
    UNION ALL
    SELECT order_id, strftime(ordered_at, '%Y-%m'), coalesce(total_amount, 0)
    FROM latest
    WHERE op <> 'delete' AND status = 'completed' AND ordered_at IS NOT NULL
)
SELECT month,
    coalesce(sum(was), 0) AS revenue_before,
    coalesce(sum(becomes) FILTER (was IS NULL), 0) AS added,
    coalesce(sum(was) FILTER (becomes IS NULL), 0) AS removed,
    coalesce(sum(becomes - was), 0) AS repriced,
    coalesce(sum(becomes), 0) AS revenue_after
FROM before FULL JOIN after USING (order_id, month)
GROUP BY month
