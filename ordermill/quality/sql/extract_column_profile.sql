WITH cells AS (
    SELECT extracted_on,
        unnest([
            'order_id', 'customer_id', 'full_name', 'country', 'ordered_at', 'status',
            'total_amount'
        ]) AS column_name,
        unnest([
            order_id::TEXT, customer_id::TEXT, full_name, country, ordered_at::TEXT, status,
            if(isnan(total_amount), NULL, total_amount)::DECIMAL(12, 2)::TEXT
        ]) AS value
    FROM order_extracts
), counted AS (
    SELECT *, count(*) AS copies FROM cells GROUP BY ALL
)
SELECT extracted_on, column_name, sum(copies)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS missing,
    coalesce(sum(copies) FILTER (replace(value, ' ', '') = ''), 0)::BIGINT AS blank,
    count(value) AS distinct_values,
    coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY extracted_on, column_name
