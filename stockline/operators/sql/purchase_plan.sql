WITH stock AS (
    SELECT DISTINCT * FROM inventory
    QUALIFY RANK() OVER (PARTITION BY inventoryId ORDER BY snapshotAt DESC NULLS LAST) = 1
),
held AS (SELECT productId, GREATEST(SUM(onHandQty), 0) AS stock FROM stock GROUP BY productId),
lines AS (
    SELECT * FROM (SELECT DISTINCT * FROM order_lines)
    WHERE orderLineId <> ''
    QUALIFY COUNT(*) OVER (PARTITION BY orderLineId) = 1
),
due AS (SELECT orderId, MIN(dueAt) AS dueAt FROM sales_orders WHERE status = 'Open' GROUP BY orderId),
wanted AS (
    SELECT l.productId, d.dueAt, l.requestedQty AS qty, COALESCE(h.stock, 0) AS stock
    FROM lines AS l JOIN due AS d ON d.orderId = l.orderId LEFT JOIN held AS h ON h.productId = l.productId
    WHERE l.productId IS NOT NULL
),
running AS (
    SELECT productId, dueAt, stock, SUM(qty) OVER (PARTITION BY productId ORDER BY dueAt) AS soFar
    FROM wanted WHERE dueAt IS NOT NULL
),
runs_out AS (SELECT productId, MIN(dueAt) AS runsOutAt FROM running WHERE soFar > stock GROUP BY productId),
short AS (
    SELECT productId, CAST(SUM(qty) - MAX(stock) AS BIGINT) AS buyQty FROM wanted GROUP BY productId HAVING SUM(qty) > MAX(stock)
),
sources AS (
    SELECT productId, CASE WHEN COUNT(DISTINCT supplierId) = 1 THEN MIN(supplierId) END AS supplierId
    FROM products GROUP BY productId
),
leads AS (SELECT supplierId, MAX(leadTimeDays) AS days FROM suppliers WHERE leadTimeDays >= 0 GROUP BY supplierId)
SELECT s.productId, p.supplierId, s.buyQty, r.runsOutAt, r.runsOutAt - to_hours(24 * l.days) AS orderBy
FROM short AS s
LEFT JOIN runs_out AS r ON r.productId = s.productId
LEFT JOIN sources AS p ON p.productId = s.productId
LEFT JOIN leads AS l ON l.supplierId = p.supplierId
