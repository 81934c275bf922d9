SELECT 'C6' AS rule, 'inventory' AS tableName, 'productId' AS columnName, productId AS rowKey,
       'stock rows: ' || CAST(COUNT(*) AS VARCHAR) AS detail
FROM inventory WHERE productId IS NOT NULL GROUP BY productId HAVING COUNT(*) > 1
