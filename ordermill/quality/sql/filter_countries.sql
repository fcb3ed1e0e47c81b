SELECT order_id, extracted_on, customer_id, country, status,
    if(isnan(total_amount), NULL, total_amount) AS total_amount
FROM order_extracts
WHERE country IN ('PL', 'DE')
