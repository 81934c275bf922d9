WITH once AS (
    SELECT DISTINCT ON (receiptId) receiptId, orderLineId, qty, receivedAt, loadedAt
    FROM receipts ORDER BY receiptId, loadedAt, orderLineId NULLS FIRST, qty NULLS FIRST, receivedAt NULLS FIRST
),
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(receivedAt, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$') THEN TRY_CAST(receivedAt AS TIMESTAMPTZ) END AS recv_at FROM once
)
SELECT receiptId, orderLineId, recv_at AS receivedAt, loadedAt,
       (epoch_us(loadedAt) - epoch_us(recv_at)) / 3600000000.0 AS delayHours
FROM parsed
WHERE recv_at IS NOT NULL AND epoch_us(loadedAt) - epoch_us(recv_at) > 86400000000
