WITH paid AS (
    SELECT order_id, customer_id, total_amount FROM shop_orders WHERE total_amount > 0
), medians AS (
    SELECT customer_id, list_sort(list(total_amount))[(count(*) + 1) // 2] AS median_amount
    FROM paid
    GROUP BY customer_id
    HAVING count(*) >= 8
), spreads AS (
    SELECT customer_id, median_amount,
        list_sort(list(abs(total_amount - median_amount)))[(count(*) + 1) // 2] AS median_deviation
    FROM paid JOIN medians USING (customer_id)
    GROUP BY customer_id, median_amount
)
SELECT order_id, customer_id, total_amount, median_amount, median_deviation
FROM paid JOIN spreads USING (customer_id)
WHERE median_deviation > 0 AND total_amount - median_amount > 10 * median_deviation
