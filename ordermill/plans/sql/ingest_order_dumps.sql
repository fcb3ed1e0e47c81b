WITH split AS (
    SELECT line_id, file_name,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}') AS shaped,
        [
            nullif(CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
            FOR raw IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM order_dump_lines
    WHERE line_text
        NOT IN ('', 'order_id,customer_id,full_name,country,ordered_at,status,total_amount')
), judged AS (
    SELECT line_id, file_name,
        CASE WHEN NOT shaped THEN 'shape'
            WHEN NOT regexp_full_match(coalesce(fields[1], ''), '[0-9]{1,18}')
                OR NOT regexp_full_match(fields[2], '[0-9]{1,18}') THEN 'id'
            WHEN fields[5] LIKE '0000%' OR length(fields[5]) <> 19 OR fields[5] IS DISTINCT FROM
                strftime(try_cast(fields[5] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') THEN 'date'
            WHEN NOT regexp_full_match(fields[7], '-?[0-9]{1,10}(\.[0-9]{1,2})?') THEN 'amount'
        END AS reject_reason,
        CASE WHEN reject_reason IS NULL THEN fields END AS kept
    FROM split
)
SELECT line_id, file_name, reject_reason, kept[1]::BIGINT AS order_id,
    kept[2]::BIGINT AS customer_id, kept[3] AS full_name, kept[4] AS country,
    kept[5]::TIMESTAMP AS ordered_at, kept[6] AS status, kept[7]::DECIMAL(12, 2) AS total_amount
FROM judged
