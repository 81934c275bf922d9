WITH n AS (SELECT (SELECT COUNT(DISTINCT orderId) FROM sales_orders) AS n, (SELECT COUNT(DISTINCT productId) FROM products) AS p),
k AS (SELECT unnest(range(1, 2 * n + 1)) AS k, p FROM n),
lines AS (
    SELECT k, printf('OL%03d', k) AS orderLineId, printf('O%03d', (k - 1) // 2 + 1) AS orderId,
           printf('P%02d', ((k - 1) % p) + 1) AS productId, CAST(10 AS BIGINT) AS requestedQty,
           CAST(10 - CASE k WHEN 1 THEN 4 WHEN 3 THEN 2 WHEN 5 THEN 3 ELSE 0 END AS BIGINT) AS allocatedQty
    FROM k
)
SELECT orderLineId, orderId, productId, requestedQty, allocatedQty,
       CAST(GREATEST(requestedQty - allocatedQty, 0) AS BIGINT) AS shortageQty
FROM lines
