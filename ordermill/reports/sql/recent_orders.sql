SELECT order_id, customer_id, full_name, country, ordered_at, status, total_amount
FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
WHERE ordered_at >= DATE '2026-07-29' - INTERVAL 30 DAY
ORDER BY ordered_at DESC
