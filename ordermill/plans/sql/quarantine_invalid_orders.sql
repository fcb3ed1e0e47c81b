SELECT order_id, customer_id, full_name, country, ordered_at, status, total_amount,
    concat_ws(',',
        CASE WHEN customer_id IS NULL THEN 'no_customer_id' END,
        CASE WHEN coalesce(full_name, '') = '' THEN 'no_name' END,
        CASE WHEN coalesce(status, '') NOT IN ('completed', 'pending', 'cancelled', 'refunded')
            THEN 'unknown_status' END,
        CASE WHEN total_amount IS NULL THEN 'no_amount' END,
        CASE WHEN total_amount < 0 THEN 'negative_amount' END
    ) AS reasons
FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
WHERE reasons <> ''
