SELECT strftime(ordered_at, '%Y-%m') AS month,
    coalesce(sum(total_amount), 0) AS reported,
    coalesce(sum(total_amount) FILTER (coalesce(full_name, '') = ''), 0) AS without_name,
    coalesce(sum(total_amount) FILTER (full_name <> '' AND total_amount < 0), 0) AS negative,
    reported - without_name - negative AS published,
    count(*) FILTER ((full_name <> '' AND total_amount >= 0) IS NOT TRUE) AS unpublished_orders
FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
WHERE status = 'completed' AND ordered_at IS NOT NULL
GROUP BY month
