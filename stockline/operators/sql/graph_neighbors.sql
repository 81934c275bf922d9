SELECT g.productId, i.inventoryId, i.warehouseId, i.onHandQty, i.snapshotAt
FROM (SELECT DISTINCT productId FROM products WHERE productId IS NOT NULL) AS g
JOIN inventory AS i ON i.productId = g.productId
WHERE i.inventoryId IS NOT NULL
