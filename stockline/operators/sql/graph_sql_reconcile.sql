-- Graph paths need a line key; report rows without one are counted as only in SQL.
WITH report AS (
    SELECT o.orderId, l.orderLineId, p.productId, s.supplierId, l.requestedQty - l.allocatedQty AS shortageQty
    FROM sales_orders AS o JOIN order_lines AS l ON l.orderId = o.orderId
    JOIN products AS p ON p.productId = l.productId JOIN suppliers AS s ON s.supplierId = p.supplierId
    WHERE o.status = 'Open' AND o.dueAt >= TIMESTAMPTZ '2026-09-14 00:00:00+00' AND o.dueAt < TIMESTAMPTZ '2026-09-21 00:00:00+00'
      AND l.requestedQty > l.allocatedQty
),
per_row AS (
    SELECT COUNT(*) AS g, COUNT(*) AS q
    FROM report GROUP BY orderId, orderLineId, productId, supplierId, shortageQty
)
SELECT CAST(COALESCE(SUM(LEAST(g, q)), 0) AS BIGINT) AS matched,
       CAST(COALESCE(SUM(GREATEST(g - q, 0)), 0) AS BIGINT) AS onlyGraph,
       CAST(COALESCE(SUM(GREATEST(q - g, 0)), 0) AS BIGINT) AS onlySql,
       COALESCE(SUM(GREATEST(g - q, 0)), 0) = 0 AND COALESCE(SUM(GREATEST(q - g, 0)), 0) = 0 AS agree
FROM per_row
