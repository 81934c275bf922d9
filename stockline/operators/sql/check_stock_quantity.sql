SELECT 'C5' AS rule, 'inventory' AS tableName, 'onHandQty' AS columnName, inventoryId AS rowKey,
       'onHandQty ' || CAST(onHandQty AS VARCHAR) AS detail
FROM inventory WHERE onHandQty < 0
