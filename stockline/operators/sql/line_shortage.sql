SELECT orderLineId, orderId, productId, requestedQty, allocatedQty,
       CASE WHEN requestedQty IS NOT NULL AND allocatedQty IS NOT NULL
            THEN CAST(GREATEST(requestedQty - allocatedQty, 0) AS BIGINT) END AS shortageQty
FROM order_lines
