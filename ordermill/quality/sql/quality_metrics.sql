WITH judged AS (
    SELECT extracted_on, status, country IN ('PL', 'DE') AS chosen,
        if(isnan(total_amount), NULL, total_amount) AS amount,
        coalesce(
            customer_id IS NOT NULL AND full_name <> '' AND amount >= 0
            AND status IN ('completed', 'pending', 'cancelled', 'refunded'), false
        ) AS valid
    FROM order_extracts
)
SELECT extracted_on, count(*) AS rows_in,
    count(*) FILTER (chosen) AS rows_in_countries,
    count(*) FILTER (chosen AND NOT valid) AS invalid_rows,
    count(*) FILTER (chosen AND amount IS NULL) AS amounts_filled,
    count(*) FILTER (chosen AND amount < 0) AS amounts_clipped,
    count(*) FILTER (chosen AND coalesce(amount, 0) < 100) AS size_s,
    count(*) FILTER (chosen AND amount >= 100 AND amount < 500) AS size_m,
    count(*) FILTER (chosen AND amount >= 500 AND amount < 1000) AS size_l,
    count(*) FILTER (chosen AND amount >= 1000) AS size_xl,
    count(*) FILTER (chosen AND valid AND status = 'completed') AS rows_kept
FROM judged
GROUP BY extracted_on
