SELECT order_id,
    CASE WHEN op <> 'delete' THEN customer_id END AS customer_id,
    CASE WHEN op <> 'delete' THEN ordered_at END AS ordered_at,
    CASE WHEN op <> 'delete' THEN status END AS status,
    CASE WHEN op <> 'delete' THEN total_amount END AS total_amount,
    op = 'delete' AS is_deleted, change_id AS last_change_id, changed_at AS last_changed_at
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
