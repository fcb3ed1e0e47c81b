WITH known AS (
    SELECT unnest(['completed', 'pending', 'cancelled', 'refunded']) AS name
)
SELECT status, name AS likely_status, count(*) AS orders,
    sum(greatest(total_amount, 0)) AS amount_sum, max(ordered_at) AS last_ordered_at
FROM (FROM shop_orders ANTI JOIN known ON status = name)
LEFT JOIN known ON levenshtein(lower(trim(status, ' ')), name) <= 1
GROUP BY status, name
