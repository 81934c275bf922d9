SELECT inventoryId, productId, warehouseId, onHandQty, snapshotAt FROM (
    SELECT *, row_number() OVER (
        PARTITION BY inventoryId
        ORDER BY COALESCE(epoch_us(snapshotAt), -9223372036854775808) DESC,
                 COALESCE(onHandQty, -9223372036854775808) DESC,
                 COALESCE(productId, '') DESC, COALESCE(warehouseId, '') DESC
    ) AS rn
    FROM inventory WHERE inventoryId IS NOT NULL AND inventoryId <> ''
) WHERE rn = 1
