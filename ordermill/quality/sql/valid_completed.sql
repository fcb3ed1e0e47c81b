SELECT order_id, extracted_on, customer_id, full_name, country, ordered_at, total_amount
FROM order_extracts
WHERE customer_id IS NOT NULL AND full_name <> '' AND status = 'completed'
    AND if(isnan(total_amount), NULL, total_amount) >= 0
