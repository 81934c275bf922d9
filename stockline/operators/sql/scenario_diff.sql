WITH once AS (
    SELECT DISTINCT ON (receiptId) receiptId, orderLineId, qty, receivedAt, loadedAt
    FROM receipts ORDER BY receiptId, loadedAt, orderLineId NULLS FIRST, qty NULLS FIRST, receivedAt NULLS FIRST
),
counted AS (
    SELECT orderLineId, qty, CASE WHEN regexp_full_match(receivedAt, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$') THEN TRY_CAST(receivedAt AS TIMESTAMPTZ) END AS recv_at
    FROM once
    WHERE qty > 0 AND orderLineId IN (SELECT orderLineId FROM order_lines WHERE orderLineId IS NOT NULL)
),
per_line AS (
    SELECT orderLineId, SUM(qty) AS received FROM counted WHERE recv_at IS NOT NULL GROUP BY orderLineId
),
after_lines AS (
    SELECT l.orderLineId, l.orderId, l.productId, l.requestedQty, l.allocatedQty + COALESCE(p.received, 0) AS allocatedQty
    FROM order_lines AS l LEFT JOIN per_line AS p ON p.orderLineId = l.orderLineId
),
before_rows AS (
    SELECT l.orderLineId, l.requestedQty - l.allocatedQty AS shortageQty
    FROM sales_orders AS o JOIN order_lines AS l ON l.orderId = o.orderId
    JOIN products AS pr ON pr.productId = l.productId JOIN suppliers AS s ON s.supplierId = pr.supplierId
    WHERE o.status = 'Open' AND o.dueAt >= TIMESTAMPTZ '2026-09-14 00:00:00+00' AND o.dueAt < TIMESTAMPTZ '2026-09-21 00:00:00+00'
      AND l.requestedQty > l.allocatedQty
),
after_rows AS (
    SELECT l.orderLineId, l.requestedQty - l.allocatedQty AS shortageQty
    FROM sales_orders AS o JOIN after_lines AS l ON l.orderId = o.orderId
    JOIN products AS pr ON pr.productId = l.productId JOIN suppliers AS s ON s.supplierId = pr.supplierId
    WHERE o.status = 'Open' AND o.dueAt >= TIMESTAMPTZ '2026-09-14 00:00:00+00' AND o.dueAt < TIMESTAMPTZ '2026-09-21 00:00:00+00'
      AND l.requestedQty > l.allocatedQty
),
b AS (SELECT orderLineId, CAST(SUM(shortageQty) AS BIGINT) AS beforeQty, true AS inB FROM before_rows GROUP BY orderLineId),
a AS (SELECT orderLineId, CAST(SUM(shortageQty) AS BIGINT) AS afterQty, true AS inA FROM after_rows GROUP BY orderLineId)
SELECT COALESCE(b.orderLineId, a.orderLineId) AS orderLineId, b.beforeQty, a.afterQty,
       CASE WHEN a.inA IS NULL THEN 'resolved' WHEN b.inB IS NULL THEN 'new' ELSE 'remaining' END AS state
FROM b FULL OUTER JOIN a ON b.orderLineId IS NOT DISTINCT FROM a.orderLineId
