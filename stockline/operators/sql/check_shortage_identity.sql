SELECT 'C9' AS rule, 'order_lines' AS tableName, 'shortageQty' AS columnName, orderLineId AS rowKey,
       printf('stored %d, expected %d', shortageQty, requestedQty - allocatedQty) AS detail
FROM order_lines
WHERE requestedQty IS NOT NULL AND allocatedQty IS NOT NULL AND shortageQty IS NOT NULL
  AND allocatedQty <= requestedQty AND shortageQty <> requestedQty - allocatedQty
