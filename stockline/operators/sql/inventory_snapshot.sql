WITH p AS (SELECT DISTINCT productId FROM products WHERE productId IS NOT NULL),
ranked AS (SELECT productId, row_number() OVER (ORDER BY productId) AS k FROM p),
alloc AS (SELECT productId, SUM(allocatedQty) AS allocated FROM order_lines GROUP BY productId)
SELECT printf('I%03d', r.k) AS inventoryId, r.productId, 'W01' AS warehouseId,
       CAST(COALESCE(a.allocated, 0) AS BIGINT) AS onHandQty, TIMESTAMPTZ '2026-09-14 00:00:00+00' AS snapshotAt
FROM ranked AS r LEFT JOIN alloc AS a ON a.productId = r.productId
