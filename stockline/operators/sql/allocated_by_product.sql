SELECT productId, CAST(COALESCE(SUM(allocatedQty), 0) AS BIGINT) AS allocated
FROM order_lines WHERE productId IS NOT NULL GROUP BY productId
