SELECT 'Suppliers' AS label, supplierId AS id FROM suppliers
UNION ALL SELECT 'Products', productId FROM products
UNION ALL SELECT 'InventoryItems', inventoryId FROM inventory
UNION ALL SELECT 'SalesOrders', orderId FROM sales_orders
UNION ALL SELECT 'OrderLines', orderLineId FROM order_lines
