WITH once AS (
    SELECT DISTINCT ON (receiptId) receiptId, orderLineId, qty, receivedAt, loadedAt
    FROM receipts ORDER BY receiptId, loadedAt, orderLineId NULLS FIRST, qty NULLS FIRST, receivedAt NULLS FIRST
),
counted AS (
    SELECT orderLineId, qty, CASE WHEN regexp_full_match(receivedAt, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$') THEN TRY_CAST(receivedAt AS TIMESTAMPTZ) END AS recv_at
    FROM once
    WHERE qty > 0 AND orderLineId IN (SELECT orderLineId FROM order_lines WHERE orderLineId IS NOT NULL)
),
line_products AS (SELECT DISTINCT orderLineId, productId FROM order_lines WHERE productId IS NOT NULL),
per_product AS (
    SELECT lp.productId, SUM(c.qty) AS received, MAX(c.recv_at) AS last_at
    FROM counted AS c JOIN line_products AS lp ON lp.orderLineId = c.orderLineId
    WHERE c.recv_at IS NOT NULL GROUP BY lp.productId
),
first_row AS (SELECT productId, MIN(inventoryId) AS inventoryId FROM inventory GROUP BY productId),
targets AS (
    SELECT f.productId, f.inventoryId, p.received, p.last_at
    FROM first_row AS f JOIN per_product AS p ON p.productId = f.productId
)
SELECT i.inventoryId, i.productId, i.warehouseId,
       CAST(CASE WHEN t.received IS NULL THEN i.onHandQty ELSE i.onHandQty + t.received END AS BIGINT) AS onHandQty,
       COALESCE(t.last_at, i.snapshotAt) AS snapshotAt
FROM inventory AS i LEFT JOIN targets AS t ON t.productId = i.productId AND t.inventoryId = i.inventoryId
