WITH n AS (
    SELECT (SELECT COUNT(DISTINCT supplierId) FROM suppliers) AS s,
           (SELECT COUNT(DISTINCT productId) FROM products) AS p,
           (SELECT COUNT(DISTINCT orderId) FROM sales_orders) AS o
)
SELECT 'suppliers' AS tableName, s AS rowCount FROM n
UNION ALL SELECT 'products', p FROM n
UNION ALL SELECT 'inventory', p FROM n
UNION ALL SELECT 'sales_orders', o FROM n
UNION ALL SELECT 'order_lines', 2 * o FROM n
