WITH created AS (
    SELECT order_id, min(changed_at) AS created_at, created_at + INTERVAL 48 HOUR AS due_at
    FROM order_changes
    WHERE op = 'insert'
    GROUP BY order_id
), settlements AS (
    SELECT * FROM order_changes
    WHERE op = 'delete' OR status IN ('completed', 'cancelled', 'refunded')
)
SELECT c.order_id, created_at, due_at, min(s.changed_at) AS settled_at
FROM created c LEFT JOIN settlements s ON s.order_id = c.order_id AND s.changed_at >= created_at
WHERE due_at < (SELECT max(changed_at) FROM order_changes)
GROUP BY c.order_id, created_at, due_at
HAVING settled_at IS NULL OR settled_at > due_at
