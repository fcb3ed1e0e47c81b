WITH ranked AS (
    SELECT date_trunc('month', ordered_at) AS start, customer_id,
        coalesce(sum(total_amount), 0) AS spent,
        rank() OVER (PARTITION BY start ORDER BY spent DESC) AS month_rank
    FROM shop_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT strftime(r.start, '%Y-%m') AS month, r.customer_id, r.spent, r.month_rank,
    p.spent AS previous_spent, p.month_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.customer_id = r.customer_id AND p.start = r.start - INTERVAL 1 MONTH
WHERE r.month_rank <= 10
