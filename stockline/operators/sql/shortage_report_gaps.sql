-- Every short line by what the shortage report makes of it.
WITH due AS (
  SELECT * FROM sales_orders
  WHERE status = 'Open' AND dueAt >= TIMESTAMPTZ '2026-09-14 00:00:00+00' AND dueAt < TIMESTAMPTZ '2026-09-21 00:00:00+00'
),
supplied AS (
  SELECT p.productId, COUNT(*) AS copies FROM products AS p JOIN suppliers AS s ON s.supplierId = p.supplierId GROUP BY p.productId
),
due_orders AS (SELECT orderId, COUNT(*) AS copies FROM due GROUP BY orderId),
judged AS (
  SELECT l.requestedQty - l.allocatedQty AS shortage, d.copies * s.copies AS reportRows,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM sales_orders AS o WHERE o.orderId = l.orderId) THEN 'unknown_order'
      WHEN NOT EXISTS (SELECT 1 FROM sales_orders AS o WHERE o.orderId = l.orderId AND o.status = 'Open') THEN 'not_open'
      WHEN d.orderId IS NULL THEN 'outside_window'
      WHEN NOT EXISTS (SELECT 1 FROM products AS p WHERE p.productId = l.productId) THEN 'unknown_product'
      WHEN s.productId IS NULL THEN 'unknown_supplier'
      ELSE 'reported'
    END AS outcome
  FROM order_lines AS l
  LEFT JOIN due_orders AS d ON d.orderId = l.orderId
  LEFT JOIN supplied AS s ON s.productId = l.productId
  WHERE l.requestedQty > l.allocatedQty
)
SELECT o.outcome, COUNT(j.outcome) AS lines, CAST(COALESCE(SUM(j.shortage), 0) AS BIGINT) AS shortageQty,
       CAST(COALESCE(SUM(j.reportRows) FILTER (j.outcome = 'reported'), 0) AS BIGINT) AS reportRows
FROM (VALUES ('unknown_order'), ('not_open'), ('outside_window'), ('unknown_product'), ('unknown_supplier'), ('reported')) AS o(outcome)
LEFT JOIN judged AS j ON j.outcome = o.outcome
GROUP BY o.outcome
