SELECT 'C4' AS rule, 'products' AS tableName, 'supplierId' AS columnName, c.productId AS rowKey,
       'no suppliers.supplierId = ' || c.supplierId AS detail
FROM products AS c
WHERE c.supplierId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM suppliers AS p WHERE p.supplierId = c.supplierId)
UNION ALL
SELECT 'C4', 'inventory', 'productId', c.inventoryId, 'no products.productId = ' || c.productId
FROM inventory AS c
WHERE c.productId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products AS p WHERE p.productId = c.productId)
UNION ALL
SELECT 'C4', 'order_lines', 'orderId', c.orderLineId, 'no sales_orders.orderId = ' || c.orderId
FROM order_lines AS c
WHERE c.orderId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_orders AS p WHERE p.orderId = c.orderId)
UNION ALL
SELECT 'C4', 'order_lines', 'productId', c.orderLineId, 'no products.productId = ' || c.productId
FROM order_lines AS c
WHERE c.productId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products AS p WHERE p.productId = c.productId)
