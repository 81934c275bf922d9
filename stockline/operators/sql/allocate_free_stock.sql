WITH stock AS (
    SELECT DISTINCT * FROM inventory
    QUALIFY RANK() OVER (PARTITION BY inventoryId ORDER BY snapshotAt DESC NULLS LAST) = 1
),
on_hand AS (SELECT productId, SUM(onHandQty) AS qty FROM stock GROUP BY productId),
due AS (SELECT orderId, MIN(dueAt) AS dueAt FROM sales_orders WHERE status = 'Open' GROUP BY orderId),
open_lines AS (SELECT DISTINCT l.*, d.dueAt FROM order_lines AS l JOIN due AS d ON d.orderId = l.orderId),
held AS (SELECT productId, SUM(allocatedQty) AS qty FROM open_lines GROUP BY productId),
keyed AS (
    SELECT orderLineId FROM (SELECT DISTINCT * FROM order_lines)
    WHERE orderLineId <> '' GROUP BY orderLineId HAVING COUNT(*) = 1
),
claims AS (
    SELECT l.*, l.requestedQty - l.allocatedQty AS wanted,
        GREATEST(COALESCE(s.qty, 0) - COALESCE(h.qty, 0), 0) AS free,
        SUM(l.requestedQty - l.allocatedQty) OVER (PARTITION BY l.productId ORDER BY l.dueAt NULLS LAST, l.orderId, l.orderLineId) AS soFar
    FROM open_lines AS l JOIN keyed AS k ON k.orderLineId = l.orderLineId
    JOIN held AS h ON h.productId = l.productId LEFT JOIN on_hand AS s ON s.productId = l.productId
    WHERE l.requestedQty > l.allocatedQty
),
served AS (SELECT *, CAST(GREATEST(LEAST(wanted, free - (soFar - wanted)), 0) AS BIGINT) AS grantedQty FROM claims)
SELECT orderLineId, orderId, productId, wanted AS shortageQty, grantedQty, wanted - grantedQty AS remainingQty FROM served
