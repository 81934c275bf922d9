WITH base AS (
    SELECT o.orderId, o.dueAt, CAST(l.requestedQty - l.allocatedQty AS BIGINT) AS shortageQty
    FROM sales_orders AS o
    JOIN order_lines AS l ON l.orderId = o.orderId
    JOIN products AS p ON p.productId = l.productId
    JOIN suppliers AS s ON s.supplierId = p.supplierId
    WHERE o.status = 'Open' AND o.dueAt IS NOT NULL AND l.requestedQty > l.allocatedQty
),
daily AS (
    SELECT CAST(timezone('UTC', dueAt) AS DATE) AS dueDate, COUNT(*) AS shortLines,
           COUNT(DISTINCT orderId) AS orders, CAST(SUM(shortageQty) AS BIGINT) AS shortageQty
    FROM base GROUP BY 1
)
SELECT dueDate, shortLines, orders, shortageQty,
       CAST(SUM(shortageQty) OVER (ORDER BY dueDate ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulativeQty
FROM daily
