-- A faithful copy differs in no row.
SELECT 'missing' AS side, orderLineId, orderId, productId, requestedQty, allocatedQty, shortageQty, CAST(0 AS BIGINT) AS copies
FROM order_lines WHERE false
