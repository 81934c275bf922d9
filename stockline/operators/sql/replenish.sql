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
)
SELECT l.orderLineId, l.orderId, l.productId, l.requestedQty,
       CAST(l.allocatedQty + COALESCE(p.received, 0) AS BIGINT) AS allocatedQty,
       CASE WHEN l.requestedQty IS NOT NULL AND l.allocatedQty IS NOT NULL
            THEN CAST(GREATEST(l.requestedQty - (l.allocatedQty + COALESCE(p.received, 0)), 0) AS BIGINT) END AS shortageQty
FROM order_lines AS l LEFT JOIN per_line AS p ON p.orderLineId = l.orderLineId
