SELECT 'vertex' AS kind, label AS name, COUNT(*) AS count FROM (
SELECT 'Suppliers' AS label, supplierId AS id FROM suppliers
UNION ALL SELECT 'Products', productId FROM products
UNION ALL SELECT 'InventoryItems', inventoryId FROM inventory
UNION ALL SELECT 'SalesOrders', orderId FROM sales_orders
UNION ALL SELECT 'OrderLines', orderLineId FROM order_lines
) GROUP BY label
UNION ALL
SELECT 'edge', type, COUNT(*) FROM (
SELECT 'supplies' AS type, supplierId AS src, productId AS dst FROM products WHERE supplierId IS NOT NULL AND productId IS NOT NULL
UNION ALL SELECT 'has_inventory', productId, inventoryId FROM inventory WHERE productId IS NOT NULL AND inventoryId IS NOT NULL
UNION ALL SELECT 'contains_line', orderId, orderLineId FROM order_lines WHERE orderId IS NOT NULL AND orderLineId IS NOT NULL
UNION ALL SELECT 'refers_to', orderLineId, productId FROM order_lines WHERE orderLineId IS NOT NULL AND productId IS NOT NULL
) GROUP BY type
