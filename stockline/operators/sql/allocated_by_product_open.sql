SELECT productId, CAST(COALESCE(SUM(allocatedQty), 0) AS BIGINT) AS allocated
FROM order_lines
WHERE productId IS NOT NULL AND orderId IN (SELECT orderId FROM sales_orders WHERE status = 'Open')
GROUP BY productId
