SELECT orderId, status, dueAt
FROM sales_orders
WHERE status = 'Open' AND dueAt >= TIMESTAMPTZ '2026-09-14 00:00:00+00' AND dueAt < TIMESTAMPTZ '2026-09-21 00:00:00+00'
