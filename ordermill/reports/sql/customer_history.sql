WITH instants AS (
    SELECT *, op <> 'delete' AS present
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT *
    FROM instants
    WINDOW log AS (PARTITION BY customer_id ORDER BY changed_at)
    QUALIFY NOT present OR NOT lag(present, 1, false) OVER log
        OR full_name IS DISTINCT FROM lag(full_name) OVER log
        OR country IS DISTINCT FROM lag(country) OVER log
)
SELECT customer_id, count(*) FILTER (present) OVER log AS version_number, full_name, country,
    changed_at AS valid_from, lead(changed_at) OVER log AS valid_to, valid_to IS NULL AS is_current
FROM turns
WINDOW log AS (PARTITION BY customer_id ORDER BY changed_at)
QUALIFY present
