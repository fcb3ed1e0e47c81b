-- Each id spreads along the links for as long as it only meets greater ids.
WITH RECURSIVE edges AS (
    SELECT customer_id AS a, linked_customer_id AS b FROM account_links WHERE a <> b
    UNION
    SELECT linked_customer_id AS a, customer_id AS b FROM account_links WHERE a <> b
), reached (node, root) AS (
    SELECT a, a FROM edges GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, root FROM reached JOIN edges ON a = node AND b > root
), members AS (
    SELECT node AS customer_id, min(root) AS buyer_id
    FROM (FROM reached UNION ALL SELECT customer_id, customer_id FROM shop_customers)
    GROUP BY node
), buyers AS (
    SELECT buyer_id, count(DISTINCT customer_id) AS accounts, count(order_id) AS buyer_orders,
        coalesce(sum(total_amount), 0) AS buyer_spent
    FROM members LEFT JOIN (FROM shop_orders WHERE status = 'completed') USING (customer_id)
    GROUP BY buyer_id
)
SELECT customer_id, buyer_id, accounts, buyer_orders, buyer_spent
FROM shop_customers JOIN members USING (customer_id) JOIN buyers USING (buyer_id)
