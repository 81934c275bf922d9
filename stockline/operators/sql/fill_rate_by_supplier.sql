WITH rows AS (
    SELECT s.supplierId, l.requestedQty, l.allocatedQty
    FROM sales_orders AS o
    JOIN order_lines AS l ON l.orderId = o.orderId
    JOIN products AS p ON p.productId = l.productId
    JOIN suppliers AS s ON s.supplierId = p.supplierId
    WHERE o.status = 'Open' AND o.dueAt >= TIMESTAMPTZ '2026-09-14 00:00:00+00' AND o.dueAt < TIMESTAMPTZ '2026-09-21 00:00:00+00'
      AND l.requestedQty IS NOT NULL AND l.allocatedQty IS NOT NULL
)
SELECT supplierId,
       CAST(SUM(requestedQty) AS BIGINT) AS requested,
       CAST(SUM(LEAST(allocatedQty, requestedQty)) AS BIGINT) AS allocated,
       CASE WHEN SUM(requestedQty) <> 0
            THEN CAST(SUM(LEAST(allocatedQty, requestedQty)) AS DOUBLE) / CAST(SUM(requestedQty) AS DOUBLE) END AS fillRate
FROM rows GROUP BY supplierId
