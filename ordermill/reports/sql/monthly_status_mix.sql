SELECT strftime(ordered_at, '%Y-%m') AS month,
    CASE WHEN total_amount >= 1000 THEN 'XL' WHEN total_amount >= 500 THEN 'L'
        WHEN total_amount >= 100 THEN 'M' ELSE 'S' END AS order_size_label,
    count(*) FILTER (status = 'completed') AS completed,
    count(*) FILTER (status = 'pending') AS pending,
    count(*) FILTER (status = 'cancelled') AS cancelled,
    count(*) FILTER (status = 'refunded') AS refunded,
    count(*) - completed - pending - cancelled - refunded AS other_status,
    coalesce(sum(total_amount) FILTER (status IN ('cancelled', 'refunded') AND total_amount > 0), 0)
        AS lost_amount,
    refunded / nullif(completed + refunded, 0) AS refund_rate
FROM shop_orders
GROUP BY 1, 2
