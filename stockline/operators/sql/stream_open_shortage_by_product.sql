SELECT productId, COUNT(*) AS shortLines, CAST(SUM(requestedQty - allocatedQty) AS BIGINT) AS shortageQty
FROM order_lines
WHERE requestedQty > allocatedQty
  AND orderId IN (SELECT orderId FROM sales_orders WHERE status = 'Open')
GROUP BY productId
