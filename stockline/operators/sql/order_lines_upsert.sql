WITH d AS (
    SELECT DISTINCT orderLineId, orderId, productId, requestedQty, allocatedQty, shortageQty
    FROM order_lines WHERE orderLineId IS NOT NULL AND orderLineId <> ''
),
v AS (SELECT orderLineId FROM d GROUP BY orderLineId HAVING COUNT(*) = 1)
SELECT * FROM d WHERE orderLineId IN (SELECT orderLineId FROM v)
