WITH rows AS (
    SELECT l.orderLineId, l.orderId, l.productId, o.dueAt
    FROM order_lines AS l JOIN sales_orders AS o ON o.orderId = l.orderId
    WHERE o.status = 'Open' AND o.dueAt IS NOT NULL AND l.requestedQty > l.allocatedQty
),
keys AS (SELECT DISTINCT productId, dueAt FROM rows WHERE productId IS NOT NULL),
cand AS (
    SELECT k.productId, k.dueAt, i.snapshotAt, i.onHandQty
    FROM keys AS k JOIN inventory AS i ON i.productId = k.productId AND i.snapshotAt <= k.dueAt
),
latest AS (SELECT productId, dueAt, MAX(snapshotAt) AS snapshotAt FROM cand GROUP BY productId, dueAt),
qty AS (
    SELECT c.productId, c.dueAt, c.snapshotAt, CAST(SUM(c.onHandQty) AS BIGINT) AS onHandAtDue
    FROM cand AS c JOIN latest AS t ON t.productId = c.productId AND t.dueAt = c.dueAt AND t.snapshotAt = c.snapshotAt
    GROUP BY c.productId, c.dueAt, c.snapshotAt
)
SELECT r.orderLineId, r.orderId, r.productId, r.dueAt, q.snapshotAt, q.onHandAtDue
FROM rows AS r LEFT JOIN qty AS q ON q.productId = r.productId AND q.dueAt = r.dueAt
