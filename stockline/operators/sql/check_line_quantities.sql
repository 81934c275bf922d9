SELECT 'C7' AS rule, 'order_lines' AS tableName, 'requestedQty' AS columnName, orderLineId AS rowKey,
       'negative: ' || CAST(requestedQty AS VARCHAR) AS detail FROM order_lines WHERE requestedQty < 0
UNION ALL SELECT 'C7', 'order_lines', 'allocatedQty', orderLineId, 'negative: ' || CAST(allocatedQty AS VARCHAR)
FROM order_lines WHERE allocatedQty < 0
UNION ALL SELECT 'C7', 'order_lines', 'shortageQty', orderLineId, 'negative: ' || CAST(shortageQty AS VARCHAR)
FROM order_lines WHERE shortageQty < 0
