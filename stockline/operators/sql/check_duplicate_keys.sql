SELECT 'C1' AS rule, t AS tableName, c AS columnName, k AS rowKey, 'rows: ' || CAST(n AS VARCHAR) AS detail FROM (
    SELECT 'suppliers' AS t, 'supplierId' AS c, supplierId AS k, COUNT(*) AS n FROM suppliers WHERE supplierId IS NOT NULL GROUP BY supplierId
    UNION ALL SELECT 'products', 'productId', productId, COUNT(*) FROM products WHERE productId IS NOT NULL GROUP BY productId
    UNION ALL SELECT 'inventory', 'inventoryId', inventoryId, COUNT(*) FROM inventory WHERE inventoryId IS NOT NULL GROUP BY inventoryId
    UNION ALL SELECT 'sales_orders', 'orderId', orderId, COUNT(*) FROM sales_orders WHERE orderId IS NOT NULL GROUP BY orderId
    UNION ALL SELECT 'order_lines', 'orderLineId', orderLineId, COUNT(*) FROM order_lines WHERE orderLineId IS NOT NULL GROUP BY orderLineId
) WHERE n > 1
