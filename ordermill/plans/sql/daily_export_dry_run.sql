WITH extracted AS (
    SELECT *, full_name <> '' AND total_amount >= 0
        AND status IN ('completed', 'pending', 'cancelled', 'refunded') AS valid
    FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
    WHERE ordered_at >= DATE '2026-07-22'
)
SELECT count(*) AS total_rows,
    coalesce(sum(total_amount) FILTER (total_amount > 0), 0) AS total_revenue,
    count(*) FILTER (valid) AS valid_rows,
    total_rows - valid_rows AS invalid_rows,
    coalesce(list_sort(list_distinct(list(country))), []) AS countries,
    [
        replace(strftime(moment, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
        FOR moment IN [min(ordered_at), max(ordered_at)] IF moment IS NOT NULL
    ] AS date_range,
    count(*) FILTER (valid AND status = 'completed') AS rows_ready
FROM extracted
