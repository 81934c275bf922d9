WITH n AS (
    SELECT (SELECT COUNT(DISTINCT supplierId) FROM suppliers) AS s,
           (SELECT COUNT(DISTINCT productId) FROM products) AS p,
           (SELECT COUNT(DISTINCT orderId) FROM sales_orders) AS o
),
k AS (SELECT unnest(range(1, 2 * o + 1)) AS k, p FROM n),
lines AS (
    SELECT ((k - 1) % p) + 1 AS product, 10 - CASE k WHEN 1 THEN 4 WHEN 3 THEN 2 WHEN 5 THEN 3 ELSE 0 END AS allocated FROM k
)
SELECT 'suppliers' AS tableName, s AS rowCount, CAST(NULL AS BIGINT) AS totalOnHand, CAST(NULL AS BIGINT) AS totalAllocated FROM n
UNION ALL SELECT 'products', p, NULL, NULL FROM n
UNION ALL SELECT 'inventory', p, (SELECT CAST(SUM(allocated) AS BIGINT) FROM lines WHERE product <= (SELECT p FROM n)), NULL FROM n
UNION ALL SELECT 'sales_orders', o, NULL, NULL FROM n
UNION ALL SELECT 'order_lines', 2 * o, NULL, (SELECT CAST(SUM(allocated) AS BIGINT) FROM lines) FROM n
