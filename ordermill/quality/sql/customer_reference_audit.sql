SELECT customer_id,
    CASE WHEN customer_id IS NULL THEN 'no_customer_id' ELSE 'unknown_customer' END AS finding,
    count(*) AS orders, coalesce(sum(total_amount), 0) AS amount_sum,
    max(ordered_at) AS last_ordered_at
FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
GROUP BY customer_id
UNION ALL
SELECT customer_id, 'no_orders', 0, 0, NULL
FROM shop_customers ANTI JOIN shop_orders USING (customer_id)
