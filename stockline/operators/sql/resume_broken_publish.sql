WITH n AS (
    SELECT 1 AS i, 'suppliers' AS tableName, count(*) AS total, (SELECT count(*) FROM (SELECT DISTINCT * FROM suppliers)) AS once FROM suppliers
    UNION ALL SELECT 2, 'products', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) FROM products
    UNION ALL SELECT 3, 'inventory', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory)) FROM inventory
    UNION ALL SELECT 4, 'sales_orders', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_orders)) FROM sales_orders
    UNION ALL SELECT 5, 'order_lines', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) FROM order_lines
)
SELECT tableName, CASE WHEN i <= 3 THEN once ELSE total END AS rowsAtBreak, once AS rowsAtEnd, total AS verticesAtBreak, once AS verticesAtEnd
FROM n
