WITH due AS (
    SELECT ordered_at::DATE AS day, count(*) AS orders, sum(total_amount) AS revenue,
        row_number() OVER (ORDER BY day) AS place
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE status = 'completed' AND total_amount >= 0 AND full_name <> '' AND ordered_at IS NOT NULL
    GROUP BY day
), missing AS (
    SELECT *, place - row_number() OVER (ORDER BY day) AS run
    FROM due
    WHERE day NOT IN (SELECT ordered_at::DATE FROM lake_orders)
)
SELECT min(day) AS first_day, max(day) AS last_day, count(*) AS missing_days,
    sum(orders)::BIGINT AS orders, sum(revenue) AS revenue
FROM missing
GROUP BY run
