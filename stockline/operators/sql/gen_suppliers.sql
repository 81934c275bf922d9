WITH n AS (SELECT COUNT(DISTINCT supplierId) AS n FROM suppliers)
SELECT printf('S%02d', k) AS supplierId, 'Demo Supplier ' || CAST(k AS VARCHAR) AS supplierName, CAST(k + 1 AS BIGINT) AS leadTimeDays
FROM (SELECT unnest(range(1, n + 1)) AS k FROM n)
