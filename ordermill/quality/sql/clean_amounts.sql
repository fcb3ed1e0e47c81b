SELECT order_id, extracted_on,
    greatest(if(isnan(e.total_amount), NULL, e.total_amount), 0) AS total_amount,
    coalesce(if(isnan(e.total_amount), NULL, e.total_amount) < 0, true) AS amount_repaired
FROM order_extracts e
