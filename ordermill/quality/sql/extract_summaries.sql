SELECT extracted_on, count(*) AS total_rows,
    coalesce(sum(if(isnan(total_amount), NULL, total_amount)::DECIMAL(12, 2)), 0) AS total_revenue,
    count(*) FILTER (
        customer_id IS NOT NULL AND full_name <> ''
        AND total_amount >= 0 AND isfinite(total_amount)
        AND status IN ('completed', 'pending', 'cancelled', 'refunded')
    ) AS valid_rows,
    total_rows - valid_rows AS invalid_rows,
    list_sort(list_distinct(list(country))) AS countries,
    [
        replace(strftime(moment, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
        FOR moment IN [min(ordered_at), max(ordered_at)] IF moment IS NOT NULL
    ] AS date_range
FROM order_extracts
GROUP BY extracted_on
