SELECT order_id, extracted_on, customer_id, full_name, status,
    if(isnan(total_amount), NULL, total_amount) AS total_amount,
    CASE WHEN customer_id IS NOT NULL AND full_name <> ''
            AND total_amount >= 0 AND isfinite(total_amount)
            AND status IN ('completed', 'pending', 'cancelled', 'refunded')
        THEN 'OK' ELSE 'INVALID' END AS validation_status
FROM order_extracts
