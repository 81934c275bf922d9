SELECT 'C2' AS rule, t AS tableName, c AS columnName, k AS rowKey,
       CASE WHEN k IS NULL THEN 'null key' ELSE 'empty key' END AS detail
FROM (
    SELECT 'suppliers' AS t, 'supplierId' AS c, supplierId AS k FROM suppliers
    UNION ALL SELECT 'products', 'productId', productId FROM products
    UNION ALL SELECT 'inventory', 'inventoryId', inventoryId FROM inventory
    UNION ALL SELECT 'sales_orders', 'orderId', orderId FROM sales_orders
    UNION ALL SELECT 'order_lines', 'orderLineId', orderLineId FROM order_lines
) WHERE k IS NULL OR k = ''
