WITH n AS (
    SELECT (SELECT COUNT(DISTINCT supplierId) FROM suppliers) AS s, (SELECT COUNT(DISTINCT productId) FROM products) AS p
),
d AS (SELECT * FROM (VALUES (1, 1, 4), (2, 3, 2), (3, 5, 3)) AS t(k, line, units))
SELECT CAST(d.k AS BIGINT) AS position, printf('O%03d', (d.line - 1) // 2 + 1) AS orderId, printf('OL%03d', d.line) AS orderLineId,
       printf('P%02d', ((d.line - 1) % n.p) + 1) AS productId, printf('S%02d', ((((d.line - 1) % n.p) + 1) - 1) % n.s + 1) AS supplierId,
       CAST(d.units AS BIGINT) AS shortageQty, true AS matched
FROM d, n
