SELECT strftime(changed_at, 'raw/customer_changes/year=%Y/month=%m/day=01') AS partition_path,
    row_number() OVER (ORDER BY partition_path) AS partition_number,
    count(*) AS row_count, count(DISTINCT customer_id) AS customers
FROM customer_changes
GROUP BY partition_path
