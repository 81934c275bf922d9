SELECT orderId, CAST(SUM(requestedQty - allocatedQty) AS BIGINT) AS shortageQty, COUNT(*) AS shortLines
FROM order_lines
WHERE requestedQty > allocatedQty AND orderId IS NOT NULL
GROUP BY orderId
