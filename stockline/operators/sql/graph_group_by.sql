WITH paths AS (
    SELECT o.orderId, l.orderLineId, p.productId, s.supplierId, CAST(l.requestedQty - l.allocatedQty AS BIGINT) AS shortageQty
    FROM sales_orders AS o
    JOIN order_lines AS l ON l.orderId = o.orderId
    JOIN products AS p ON p.productId = l.productId
    JOIN suppliers AS s ON s.supplierId = p.supplierId
    WHERE o.status = 'Open'
      AND o.dueAt >= TIMESTAMPTZ '2026-09-14 00:00:00+00'
      AND o.dueAt < TIMESTAMPTZ '2026-09-21 00:00:00+00'
      AND l.requestedQty > l.allocatedQty
)
SELECT supplierId, COUNT(*) AS paths, COUNT(DISTINCT orderId) AS orders, CAST(SUM(shortageQty) AS BIGINT) AS shortageQty
FROM paths GROUP BY supplierId
