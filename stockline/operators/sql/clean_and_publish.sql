WITH suppliers_kept AS (
    SELECT * FROM (SELECT DISTINCT * FROM suppliers) QUALIFY COUNT(*) OVER (PARTITION BY supplierId) = 1
        AND supplierId <> '' AND supplierName IS NOT NULL AND leadTimeDays IS NOT NULL
),
orders_kept AS (
    SELECT * FROM (SELECT DISTINCT * FROM sales_orders) QUALIFY COUNT(*) OVER (PARTITION BY orderId) = 1
        AND orderId <> '' AND status IS NOT NULL AND dueAt IS NOT NULL
),
products_kept AS (
    SELECT * FROM (SELECT DISTINCT * FROM products) QUALIFY COUNT(*) OVER (PARTITION BY productId) = 1
        AND productId <> '' AND productName IS NOT NULL AND supplierId IN (SELECT supplierId FROM suppliers_kept)
),
stock_known AS (
    SELECT * FROM (SELECT DISTINCT * FROM inventory) QUALIFY COUNT(*) OVER (PARTITION BY inventoryId) = 1
        AND inventoryId <> '' AND warehouseId IS NOT NULL AND onHandQty >= 0 AND snapshotAt IS NOT NULL
        AND productId IN (SELECT productId FROM products_kept)
),
stock_kept AS (SELECT * FROM stock_known QUALIFY COUNT(*) OVER (PARTITION BY productId) = 1),
lines_known AS (
    SELECT * FROM (SELECT DISTINCT * FROM order_lines) QUALIFY COUNT(*) OVER (PARTITION BY orderLineId) = 1
        AND orderLineId <> '' AND requestedQty >= allocatedQty AND allocatedQty >= 0 AND shortageQty = requestedQty - allocatedQty
        AND productId IN (SELECT productId FROM products_kept) AND orderId IN (SELECT orderId FROM orders_kept)
),
lines_open AS (
    SELECT l.*, COALESCE(s.onHandQty, 0) AS stock FROM lines_known AS l JOIN orders_kept AS o ON o.orderId = l.orderId AND o.status = 'Open'
    LEFT JOIN stock_kept AS s ON s.productId = l.productId
),
lines_over AS (SELECT orderLineId FROM lines_open QUALIFY SUM(allocatedQty) OVER (PARTITION BY productId) > stock),
counts AS (
    SELECT 'suppliers' AS tableName, (SELECT COUNT(*) FROM suppliers) AS rowsRead, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM suppliers)) AS rowsDistinct, (SELECT COUNT(*) FROM suppliers_kept) AS rowsPublished
    UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)), (SELECT COUNT(*) FROM products_kept)
    UNION ALL SELECT 'inventory', (SELECT COUNT(*) FROM inventory), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory)), (SELECT COUNT(*) FROM stock_kept)
    UNION ALL SELECT 'sales_orders', (SELECT COUNT(*) FROM sales_orders), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_orders)), (SELECT COUNT(*) FROM orders_kept)
    UNION ALL SELECT 'order_lines', (SELECT COUNT(*) FROM order_lines), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_lines)),
        (SELECT COUNT(*) FROM lines_known) - (SELECT COUNT(*) FROM lines_over)
)
SELECT tableName, rowsRead, rowsRead - rowsDistinct AS rowsRepeated, rowsDistinct - rowsPublished AS rowsQuarantined, rowsPublished FROM counts
