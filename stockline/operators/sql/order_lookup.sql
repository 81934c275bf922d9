-- Every order ID the order lines refer to, looked up exactly.
SELECT g.orderId, o.orderId IS NOT NULL AS found, o.status, o.dueAt
FROM (SELECT DISTINCT orderId FROM order_lines) AS g
LEFT JOIN sales_orders AS o ON o.orderId = g.orderId
