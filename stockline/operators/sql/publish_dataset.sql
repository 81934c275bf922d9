SELECT 'suppliers' AS tableName, COUNT(*) AS rowCount FROM suppliers
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'inventory', COUNT(*) FROM inventory
UNION ALL SELECT 'sales_orders', COUNT(*) FROM sales_orders
UNION ALL SELECT 'order_lines', COUNT(*) FROM order_lines
