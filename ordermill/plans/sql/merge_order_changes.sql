SELECT order_id, customer_id, ordered_at, status, total_amount, change_id AS last_change_id
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND op <> 'delete'
UNION ALL BY NAME
SELECT * FROM shop_orders ANTI JOIN order_changes USING (order_id)
