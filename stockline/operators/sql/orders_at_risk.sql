SELECT DISTINCT o.orderId, o.dueAt, TIMESTAMPTZ '2026-09-14 00:00:00+00' AS windowStart, TIMESTAMPTZ '2026-09-21 00:00:00+00' AS windowEnd
FROM sales_orders AS o
WHERE o.status = 'Open' AND o.dueAt >= TIMESTAMPTZ '2026-09-14 00:00:00+00' AND o.dueAt < TIMESTAMPTZ '2026-09-21 00:00:00+00'
  AND EXISTS (SELECT 1 FROM order_lines AS l WHERE l.orderId = o.orderId AND l.requestedQty > l.allocatedQty)
