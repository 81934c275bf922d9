WITH once AS (
    SELECT DISTINCT ON (receiptId) receiptId, orderLineId, qty, receivedAt, loadedAt
    FROM receipts ORDER BY receiptId, loadedAt, orderLineId NULLS FIRST, qty NULLS FIRST, receivedAt NULLS FIRST
),
counted AS (
    SELECT receiptId, orderLineId, loadedAt,
           CASE WHEN regexp_full_match(receivedAt, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$') THEN TRY_CAST(receivedAt AS TIMESTAMPTZ) END AS recv_at
    FROM once
    WHERE orderLineId IN (SELECT orderLineId FROM order_lines WHERE orderLineId IS NOT NULL)
),
rows AS (
    SELECT DISTINCT ps.supplierId, c.receiptId, (epoch_us(c.loadedAt) - epoch_us(c.recv_at)) / 3600000000.0 AS delay
    FROM counted AS c
    JOIN (SELECT DISTINCT orderLineId, productId FROM order_lines WHERE productId IS NOT NULL) AS lp ON lp.orderLineId = c.orderLineId
    JOIN (SELECT DISTINCT productId, supplierId FROM products WHERE productId IS NOT NULL) AS ps ON ps.productId = lp.productId
    WHERE c.recv_at IS NOT NULL AND ps.supplierId IN (SELECT supplierId FROM suppliers)
)
SELECT supplierId, COUNT(*) AS receipts, AVG(delay) AS meanDelayHours, MAX(delay) AS maxDelayHours,
       COUNT(*) FILTER (WHERE delay > 24) AS lateReceipts
FROM rows GROUP BY supplierId
