WITH remaining AS (
    SELECT customer_id, status, total_amount
    FROM shop_orders ANTI JOIN order_changes USING (order_id)
    UNION ALL
    SELECT customer_id, status, total_amount
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND op <> 'delete'
)
SELECT customer_id, full_name, country, count(*) AS order_count,
    (((200 * sum(total_amount))::HUGEINT + count(total_amount)) // (2 * count(total_amount)))
        ::DECIMAL(14, 0) * 0.01 AS avg_order_value,
    sum(total_amount) AS total_spent,
    rank() OVER (ORDER BY total_spent DESC) AS customer_rank
FROM remaining JOIN shop_customers USING (customer_id)
WHERE status = 'completed'
GROUP BY customer_id, full_name, country
HAVING order_count > 2 AND total_spent >= 500.005 * count(total_amount)
QUALIFY customer_rank <= 25
ORDER BY customer_rank
