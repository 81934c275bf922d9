WITH stock AS (
    SELECT DISTINCT * FROM inventory
    QUALIFY RANK() OVER (PARTITION BY inventoryId ORDER BY snapshotAt DESC NULLS LAST) = 1
),
lines AS (
    SELECT DISTINCT * FROM order_lines WHERE orderId IN (SELECT orderId FROM sales_orders WHERE status = 'Open')
),
asked AS (
    SELECT s.warehouseId, SUM(l.allocatedQty) AS allocated,
        SUM(l.requestedQty - l.allocatedQty) FILTER (WHERE l.requestedQty > l.allocatedQty) AS short
    FROM (SELECT DISTINCT warehouseId, productId FROM stock) AS s JOIN lines AS l ON l.productId = s.productId
    GROUP BY s.warehouseId
),
held AS (SELECT warehouseId, COUNT(*) AS stockRows, SUM(onHandQty) AS onHand FROM stock GROUP BY warehouseId)
SELECT h.warehouseId, h.stockRows, CAST(COALESCE(h.onHand, 0) AS BIGINT) AS onHand,
    CAST(COALESCE(a.allocated, 0) AS BIGINT) AS openAllocated, CAST(COALESCE(a.short, 0) AS BIGINT) AS openShortage
FROM held AS h LEFT JOIN asked AS a ON a.warehouseId = h.warehouseId
