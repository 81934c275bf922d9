SELECT orderLineId, orderId, productId, CAST(requestedQty - allocatedQty AS BIGINT) AS shortageQty
FROM order_lines
WHERE requestedQty > allocatedQty
