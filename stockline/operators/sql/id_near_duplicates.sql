WITH refs AS (
    SELECT 'products' AS tableName, 'supplierId' AS columnName, c.value, c.rows, p.candidate
    FROM (SELECT supplierId AS value, COUNT(*) AS rows FROM products WHERE supplierId IS NOT NULL GROUP BY supplierId) AS c
    JOIN (SELECT DISTINCT supplierId AS candidate FROM suppliers WHERE supplierId IS NOT NULL) AS p
      ON lower(trim(c.value, ' ' || chr(9))) = lower(trim(p.candidate, ' ' || chr(9)))
    WHERE c.value NOT IN (SELECT supplierId FROM suppliers WHERE supplierId IS NOT NULL)
    UNION ALL
    SELECT 'order_lines', 'orderId', c.value, c.rows, p.candidate
    FROM (SELECT orderId AS value, COUNT(*) AS rows FROM order_lines WHERE orderId IS NOT NULL GROUP BY orderId) AS c
    JOIN (SELECT DISTINCT orderId AS candidate FROM sales_orders WHERE orderId IS NOT NULL) AS p
      ON lower(trim(c.value, ' ' || chr(9))) = lower(trim(p.candidate, ' ' || chr(9)))
    WHERE c.value NOT IN (SELECT orderId FROM sales_orders WHERE orderId IS NOT NULL)
    UNION ALL
    SELECT 'order_lines', 'productId', c.value, c.rows, p.candidate
    FROM (SELECT productId AS value, COUNT(*) AS rows FROM order_lines WHERE productId IS NOT NULL GROUP BY productId) AS c
    JOIN (SELECT DISTINCT productId AS candidate FROM products WHERE productId IS NOT NULL) AS p
      ON lower(trim(c.value, ' ' || chr(9))) = lower(trim(p.candidate, ' ' || chr(9)))
    WHERE c.value NOT IN (SELECT productId FROM products WHERE productId IS NOT NULL)
)
SELECT tableName, columnName, value, candidate, rows FROM refs
