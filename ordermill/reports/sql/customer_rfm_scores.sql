WITH buyers AS (
    SELECT customer_id, (DATE '2026-07-29' - max(ordered_at)::DATE)::INTEGER AS recency_days,
        count(*) AS order_count, sum(total_amount) AS total_spent, count(*) OVER () AS n
    FROM shop_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL AND total_amount >= 0
        AND ordered_at < DATE '2026-07-29'
    GROUP BY customer_id
)
SELECT customer_id, recency_days, order_count, total_spent,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // n)::INTEGER AS spend_score
FROM buyers
