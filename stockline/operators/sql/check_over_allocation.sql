SELECT 'C8' AS rule, 'order_lines' AS tableName, 'allocatedQty' AS columnName, orderLineId AS rowKey,
       printf('allocated %d > requested %d', allocatedQty, requestedQty) AS detail
FROM order_lines WHERE allocatedQty > requestedQty
