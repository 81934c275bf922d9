WITH counted AS (
    SELECT DISTINCT receiptId, orderLineId, qty FROM receipts
    WHERE qty > 0 AND orderLineId <> ''
        AND regexp_full_match(receivedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
        AND TRY_CAST(receivedAt AS TIMESTAMPTZ) IS NOT NULL
),
received AS (SELECT orderLineId, SUM(qty) AS qty FROM counted GROUP BY orderLineId),
before AS (
    SELECT orderLineId, MIN(allocatedQty) AS qty FROM order_lines WHERE orderLineId <> ''
    GROUP BY orderLineId HAVING COUNT(*) = COUNT(allocatedQty) AND COUNT(DISTINCT allocatedQty) = 1
),
after AS (
    SELECT orderLineId, MIN(allocatedQty) AS qty FROM line_allocations WHERE orderLineId <> ''
    GROUP BY orderLineId HAVING COUNT(*) = COUNT(allocatedQty) AND COUNT(DISTINCT allocatedQty) = 1
),
changes AS (SELECT b.orderLineId, a.qty - b.qty AS changeQty FROM before AS b JOIN after AS a ON a.orderLineId = b.orderLineId),
rows AS (
    SELECT orderLineId, CAST(COALESCE(r.qty, 0) AS BIGINT) AS receivedQty, c.changeQty
    FROM received AS r FULL JOIN changes AS c USING (orderLineId)
)
SELECT orderLineId, receivedQty, changeQty,
    CASE WHEN changeQty IS NULL THEN 'unknown' WHEN changeQty = receivedQty THEN 'applied'
        WHEN changeQty < receivedQty THEN 'missing' ELSE 'excess' END AS state
FROM rows WHERE receivedQty > 0 OR changeQty <> 0
