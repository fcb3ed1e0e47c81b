WITH purchases AS (
    SELECT *, date_trunc('month', min(ordered_at) OVER (PARTITION BY customer_id)) AS cohort
    FROM shop_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL AND ordered_at IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY cohort
), activity AS (
    SELECT cohort, date_diff('month', cohort, date_trunc('month', ordered_at)) AS months_since,
        count(DISTINCT customer_id) AS active_customers, coalesce(sum(total_amount), 0) AS revenue
    FROM purchases
    GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_since::INTEGER AS months_since,
    cohort_size, active_customers, active_customers / cohort_size AS retention, revenue,
    (sum(revenue) OVER (PARTITION BY cohort ORDER BY months_since))::DOUBLE / cohort_size
        AS value_per_customer
FROM activity JOIN sizes USING (cohort)
