WITH n AS (SELECT COUNT(DISTINCT orderId) AS n FROM sales_orders)
SELECT printf('O%03d', k) AS orderId, 'Open' AS status, to_timestamp(1789344000 + (k - 1) * 86400 + 43200) AS dueAt
FROM (SELECT unnest(range(1, n + 1)) AS k FROM n)
