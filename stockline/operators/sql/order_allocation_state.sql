WITH o AS (SELECT DISTINCT orderId FROM sales_orders WHERE orderId IS NOT NULL AND orderId <> ''),
l AS (
    SELECT orderId, COUNT(*) AS lines,
           COUNT(*) FILTER (WHERE requestedQty > allocatedQty) AS shortLines,
           COUNT(*) FILTER (WHERE allocatedQty <= 0) AS unallocated
    FROM order_lines WHERE orderId IS NOT NULL GROUP BY orderId
)
SELECT o.orderId, COALESCE(l.lines, 0) AS lines, COALESCE(l.shortLines, 0) AS shortLines,
       CASE WHEN COALESCE(l.lines, 0) = 0 THEN 'no_lines'
            WHEN l.unallocated = l.lines THEN 'unallocated'
            WHEN COALESCE(l.shortLines, 0) = 0 THEN 'full'
            ELSE 'partial' END AS state
FROM o LEFT JOIN l ON l.orderId = o.orderId
