WITH n AS (SELECT (SELECT COUNT(DISTINCT productId) FROM products) AS n, (SELECT COUNT(DISTINCT supplierId) FROM suppliers) AS m)
SELECT printf('P%02d', k) AS productId, printf('S%02d', ((k - 1) % m) + 1) AS supplierId, printf('Demo Product %02d', k) AS productName
FROM (SELECT unnest(range(1, n + 1)) AS k, m FROM n)
