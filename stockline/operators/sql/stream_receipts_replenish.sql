WITH once AS (SELECT DISTINCT ON (receiptId) * FROM receipts ORDER BY receiptId, loadedAt),
counted AS (
    SELECT receiptId, orderLineId, qty,
           CASE WHEN regexp_full_match(receivedAt, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$') THEN TRY_CAST(receivedAt AS TIMESTAMPTZ) END AS recv_at
    FROM once
    WHERE qty > 0 AND orderLineId IN (SELECT orderLineId FROM order_lines WHERE orderLineId IS NOT NULL)
)
SELECT orderLineId, CAST(SUM(qty) AS BIGINT) AS receivedQty, COUNT(*) AS receipts, MAX(recv_at) AS lastReceivedAt
FROM counted GROUP BY orderLineId
