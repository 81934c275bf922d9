WITH stock AS (
    SELECT DISTINCT * FROM inventory
    QUALIFY RANK() OVER (PARTITION BY inventoryId ORDER BY snapshotAt DESC NULLS LAST) = 1
),
on_hand AS (SELECT productId, SUM(GREATEST(COALESCE(onHandQty, 0), 0)) AS qty FROM stock GROUP BY productId),
due AS (SELECT orderId, MIN(dueAt) AS dueAt FROM sales_orders WHERE status = 'Open' GROUP BY orderId),
lines AS (
    SELECT * FROM (SELECT DISTINCT * FROM order_lines)
    WHERE orderLineId <> '' QUALIFY COUNT(*) OVER (PARTITION BY orderLineId) = 1
),
booked AS (
    SELECT l.orderLineId, l.orderId, l.productId, GREATEST(COALESCE(l.allocatedQty, 0), 0) AS held, COALESCE(s.qty, 0) AS stock,
        SUM(GREATEST(COALESCE(l.allocatedQty, 0), 0)) OVER (PARTITION BY l.productId) AS total,
        SUM(GREATEST(COALESCE(l.allocatedQty, 0), 0)) OVER (
            PARTITION BY l.productId ORDER BY d.dueAt DESC NULLS FIRST, l.orderId DESC, l.orderLineId DESC
        ) AS soFar
    FROM lines AS l JOIN due AS d ON d.orderId = l.orderId LEFT JOIN on_hand AS s ON s.productId = l.productId
    WHERE l.productId IS NOT NULL
),
released AS (SELECT *, CAST(GREATEST(LEAST(held, total - stock - (soFar - held)), 0) AS BIGINT) AS releasedQty FROM booked)
SELECT orderLineId, orderId, productId, releasedQty, CAST(held - releasedQty AS BIGINT) AS allocatedQty
FROM released WHERE releasedQty > 0
