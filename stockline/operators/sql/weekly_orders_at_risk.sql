WITH w AS (
    SELECT to_timestamp(1780272000 + i * 604800) AS windowStart,
           to_timestamp(1780272000 + (i + 1) * 604800) AS windowEnd
    FROM range(0, 1000) AS t(i)
    WHERE 1780272000 + i * 604800 < epoch(TIMESTAMPTZ '2027-01-01 00:00:00+00')
),
risk AS (
    SELECT DISTINCT w.windowStart, w.windowEnd, o.orderId
    FROM w JOIN sales_orders AS o ON o.dueAt >= w.windowStart AND o.dueAt < w.windowEnd
    WHERE o.status = 'Open'
)
SELECT r.windowStart, r.windowEnd, COUNT(DISTINCT r.orderId) AS orders, COUNT(*) AS shortLines
FROM risk AS r JOIN order_lines AS l ON l.orderId = r.orderId AND l.requestedQty > l.allocatedQty
GROUP BY r.windowStart, r.windowEnd
