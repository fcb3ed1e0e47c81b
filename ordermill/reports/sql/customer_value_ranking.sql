WITH paying AS (
    SELECT customer_id, sum(total_amount) AS total_spent
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE status = 'completed'
    GROUP BY customer_id
    HAVING total_spent > 0
), running AS (
    SELECT *,
        rank() OVER (ORDER BY total_spent DESC) AS customer_rank,
        sum(total_spent) OVER (ORDER BY total_spent DESC) AS at_or_above,
        at_or_above - sum(total_spent) OVER (PARTITION BY total_spent) AS above,
        sum(total_spent) OVER () AS overall
    FROM paying
)
SELECT customer_id, total_spent, customer_rank,
    at_or_above::DOUBLE / overall::DOUBLE AS cumulative_share,
    CASE WHEN above * 100 < overall * 80 THEN 'A' WHEN above * 100 < overall * 95 THEN 'B'
        ELSE 'C' END AS value_class
FROM running
