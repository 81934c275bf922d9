WITH open_ids AS (SELECT DISTINCT orderId FROM sales_orders WHERE status = 'Open'),
lines AS (
    SELECT * FROM order_lines
    WHERE productId IS NOT NULL AND orderId IN (SELECT orderId FROM open_ids)
),
demand AS (
    SELECT productId,
           CAST(SUM(requestedQty) AS BIGINT) AS requested,
           CAST(SUM(allocatedQty) AS BIGINT) AS allocated,
           CAST(SUM(CASE WHEN requestedQty IS NOT NULL AND allocatedQty IS NOT NULL
                         THEN GREATEST(requestedQty - allocatedQty, 0) END) AS BIGINT) AS shortage
    FROM lines GROUP BY productId
),
stock AS (
    SELECT productId, CAST(COALESCE(SUM(onHandQty), 0) AS BIGINT) AS onHand
    FROM inventory WHERE productId IS NOT NULL GROUP BY productId
)
SELECT d.productId, d.requested, d.allocated, d.shortage,
       CAST(COALESCE(s.onHand, 0) AS BIGINT) AS onHand,
       d.allocated > COALESCE(s.onHand, 0) AS overCommitted
FROM demand AS d LEFT JOIN stock AS s ON s.productId = d.productId
