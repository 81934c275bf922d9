SELECT orderLineId, orderId, productId, requestedQty, allocatedQty, shortageQty FROM order_lines
