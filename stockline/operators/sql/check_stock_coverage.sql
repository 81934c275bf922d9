WITH open_ids AS (SELECT DISTINCT orderId FROM sales_orders WHERE status = 'Open'),
alloc AS (
    SELECT productId, CAST(COALESCE(SUM(allocatedQty), 0) AS BIGINT) AS allocated
    FROM order_lines WHERE productId IS NOT NULL AND orderId IN (SELECT orderId FROM open_ids)
    GROUP BY productId
),
stock AS (
    SELECT productId, CAST(COALESCE(SUM(onHandQty), 0) AS BIGINT) AS stock
    FROM inventory WHERE productId IS NOT NULL GROUP BY productId
)
SELECT 'C10' AS rule, 'inventory' AS tableName, 'onHandQty' AS columnName, a.productId AS rowKey,
       printf('open allocation %d > stock %d', a.allocated, COALESCE(s.stock, 0)) AS detail
FROM alloc AS a LEFT JOIN stock AS s ON s.productId = a.productId
WHERE a.allocated > COALESCE(s.stock, 0)
