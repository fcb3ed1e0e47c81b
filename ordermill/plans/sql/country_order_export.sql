-- Every column but processed_at, which is the moment of the run.
SELECT order_id, customer_id, full_name, country, ordered_at, status, total_amount, extracted_on,
    'OK' AS validation_status,
    CASE WHEN total_amount >= 1000 THEN 'XL' WHEN total_amount >= 500 THEN 'L'
        WHEN total_amount >= 100 THEN 'M' ELSE 'S' END AS order_size_label,
    year(ordered_at)::INTEGER AS year, month(ordered_at)::INTEGER AS month,
    total_amount > 500 AS is_high_value,
    strftime(extracted_on, 'processed/orders/year=%Y/month=%m/day=%d') AS partition_path
FROM order_extracts
WHERE country IN ('PL', 'DE') AND customer_id IS NOT NULL AND full_name <> ''
    AND status = 'completed' AND if(isnan(total_amount), NULL, total_amount) >= 0
