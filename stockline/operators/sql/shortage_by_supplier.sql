WITH base AS (
    SELECT o.orderId, l.orderLineId, p.productId, s.supplierId, o.dueAt,
           l.requestedQty, l.allocatedQty, CAST(l.requestedQty - l.allocatedQty AS BIGINT) AS shortageQty
    FROM sales_orders AS o
    JOIN order_lines AS l ON l.orderId = o.orderId
    JOIN products AS p ON p.productId = l.productId
    JOIN suppliers AS s ON s.supplierId = p.supplierId
    WHERE o.status = 'Open'
      AND o.dueAt >= TIMESTAMPTZ '2026-09-14 00:00:00+00'
      AND o.dueAt < TIMESTAMPTZ '2026-09-21 00:00:00+00'
      AND l.requestedQty > l.allocatedQty
),
agg AS (
    SELECT supplierId, COUNT(*) AS shortLines, COUNT(DISTINCT orderId) AS orders,
           CAST(SUM(shortageQty) AS BIGINT) AS shortageQty
    FROM base GROUP BY supplierId
),
attr AS (
    SELECT supplierId, supplierName, leadTimeDays FROM (
        SELECT *, row_number() OVER (
            PARTITION BY supplierId
            ORDER BY leadTimeDays IS NULL, COALESCE(leadTimeDays, 0), supplierName IS NULL, COALESCE(supplierName, '')
        ) AS rn
        FROM suppliers WHERE supplierId IS NOT NULL
    ) WHERE rn = 1
)
SELECT a.supplierId, t.supplierName, t.leadTimeDays, a.shortLines, a.orders, a.shortageQty
FROM agg AS a LEFT JOIN attr AS t ON t.supplierId = a.supplierId
