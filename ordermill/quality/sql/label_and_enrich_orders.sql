-- Every column but processed_at, which is the moment of the run.
SELECT order_id, extracted_on, ordered_at, total_amount,
    CASE WHEN total_amount >= 1000 THEN 'XL' WHEN total_amount >= 500 THEN 'L'
        WHEN total_amount >= 100 THEN 'M' ELSE 'S' END AS order_size_label,
    year(ordered_at)::INTEGER AS year, month(ordered_at)::INTEGER AS month,
    coalesce(total_amount > 500, false) AS is_high_value
FROM (
    SELECT * REPLACE (if(isnan(total_amount), NULL, total_amount) AS total_amount)
    FROM order_extracts
)
