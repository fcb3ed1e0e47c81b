WITH spend AS (
    SELECT customer_id, date_trunc('month', ordered_at) AS start, sum(total_amount) AS spent,
        start = min(start) OVER (PARTITION BY customer_id) AS is_first
    FROM shop_orders
    WHERE status = 'completed' AND total_amount > 0
        AND customer_id IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY 1, 2
), pairs AS (
    SELECT *
    FROM spend
    FULL JOIN (SELECT customer_id, start + INTERVAL 1 MONTH AS start, spent AS before FROM spend)
        USING (customer_id, start)
), calendar AS (
    SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM spend
)
SELECT strftime(start, '%Y-%m') AS month,
    coalesce(sum(before), 0) AS previous_revenue,
    coalesce(sum(spent) FILTER (is_first), 0) AS new_spend,
    coalesce(sum(spent) FILTER (NOT is_first AND before IS NULL), 0) AS returned_spend,
    coalesce(sum(spent - before) FILTER (spent > before), 0) AS increase,
    coalesce(sum(before - spent) FILTER (spent < before), 0) AS decrease,
    coalesce(sum(before) FILTER (spent IS NULL), 0) AS lapsed_spend,
    coalesce(sum(spent), 0) AS revenue
FROM calendar LEFT JOIN pairs USING (start)
GROUP BY start
