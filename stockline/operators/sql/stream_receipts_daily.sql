WITH once AS (SELECT DISTINCT ON (receiptId) * FROM receipts ORDER BY receiptId, loadedAt),
valid AS (
    SELECT receiptId, qty, CASE WHEN regexp_full_match(receivedAt, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$') THEN TRY_CAST(receivedAt AS TIMESTAMPTZ) END AS recv_at
    FROM once
)
SELECT CAST(timezone('UTC', recv_at) AS DATE) AS day, COUNT(*) AS receipts, CAST(SUM(qty) AS BIGINT) AS units
FROM valid WHERE recv_at IS NOT NULL AND qty IS NOT NULL GROUP BY 1
