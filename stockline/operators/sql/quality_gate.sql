SELECT rule, tableName, COUNT(*) AS violations, false AS passed FROM (
SELECT * FROM (
SELECT 'C1' AS rule, t AS tableName, c AS columnName, k AS rowKey, 'rows: ' || CAST(n AS VARCHAR) AS detail FROM (
    SELECT 'suppliers' AS t, 'supplierId' AS c, supplierId AS k, COUNT(*) AS n FROM suppliers WHERE supplierId IS NOT NULL GROUP BY supplierId
    UNION ALL SELECT 'products', 'productId', productId, COUNT(*) FROM products WHERE productId IS NOT NULL GROUP BY productId
    UNION ALL SELECT 'inventory', 'inventoryId', inventoryId, COUNT(*) FROM inventory WHERE inventoryId IS NOT NULL GROUP BY inventoryId
    UNION ALL SELECT 'sales_orders', 'orderId', orderId, COUNT(*) FROM sales_orders WHERE orderId IS NOT NULL GROUP BY orderId
    UNION ALL SELECT 'order_lines', 'orderLineId', orderLineId, COUNT(*) FROM order_lines WHERE orderLineId IS NOT NULL GROUP BY orderLineId
) WHERE n > 1
)
UNION ALL
SELECT * FROM (
SELECT 'C2' AS rule, t AS tableName, c AS columnName, k AS rowKey,
       CASE WHEN k IS NULL THEN 'null key' ELSE 'empty key' END AS detail
FROM (
    SELECT 'suppliers' AS t, 'supplierId' AS c, supplierId AS k FROM suppliers
    UNION ALL SELECT 'products', 'productId', productId FROM products
    UNION ALL SELECT 'inventory', 'inventoryId', inventoryId FROM inventory
    UNION ALL SELECT 'sales_orders', 'orderId', orderId FROM sales_orders
    UNION ALL SELECT 'order_lines', 'orderLineId', orderLineId FROM order_lines
) WHERE k IS NULL OR k = ''
)
UNION ALL
SELECT * FROM (
SELECT 'C3' AS rule, t AS tableName, c AS columnName, k AS rowKey, 'null value' AS detail FROM (
    SELECT 'suppliers' AS t, 'supplierId' AS c, supplierId AS k FROM suppliers WHERE supplierId IS NULL
    UNION ALL SELECT 'suppliers', 'supplierName', supplierId FROM suppliers WHERE supplierName IS NULL
    UNION ALL SELECT 'suppliers', 'leadTimeDays', supplierId FROM suppliers WHERE leadTimeDays IS NULL
    UNION ALL SELECT 'products', 'productId', productId FROM products WHERE productId IS NULL
    UNION ALL SELECT 'products', 'supplierId', productId FROM products WHERE supplierId IS NULL
    UNION ALL SELECT 'products', 'productName', productId FROM products WHERE productName IS NULL
    UNION ALL SELECT 'inventory', 'inventoryId', inventoryId FROM inventory WHERE inventoryId IS NULL
    UNION ALL SELECT 'inventory', 'productId', inventoryId FROM inventory WHERE productId IS NULL
    UNION ALL SELECT 'inventory', 'warehouseId', inventoryId FROM inventory WHERE warehouseId IS NULL
    UNION ALL SELECT 'inventory', 'onHandQty', inventoryId FROM inventory WHERE onHandQty IS NULL
    UNION ALL SELECT 'inventory', 'snapshotAt', inventoryId FROM inventory WHERE snapshotAt IS NULL
    UNION ALL SELECT 'sales_orders', 'orderId', orderId FROM sales_orders WHERE orderId IS NULL
    UNION ALL SELECT 'sales_orders', 'status', orderId FROM sales_orders WHERE status IS NULL
    UNION ALL SELECT 'sales_orders', 'dueAt', orderId FROM sales_orders WHERE dueAt IS NULL
    UNION ALL SELECT 'order_lines', 'orderLineId', orderLineId FROM order_lines WHERE orderLineId IS NULL
    UNION ALL SELECT 'order_lines', 'orderId', orderLineId FROM order_lines WHERE orderId IS NULL
    UNION ALL SELECT 'order_lines', 'productId', orderLineId FROM order_lines WHERE productId IS NULL
    UNION ALL SELECT 'order_lines', 'requestedQty', orderLineId FROM order_lines WHERE requestedQty IS NULL
    UNION ALL SELECT 'order_lines', 'allocatedQty', orderLineId FROM order_lines WHERE allocatedQty IS NULL
    UNION ALL SELECT 'order_lines', 'shortageQty', orderLineId FROM order_lines WHERE shortageQty IS NULL
)
)
UNION ALL
SELECT * FROM (
SELECT 'C4' AS rule, 'products' AS tableName, 'supplierId' AS columnName, c.productId AS rowKey,
       'no suppliers.supplierId = ' || c.supplierId AS detail
FROM products AS c
WHERE c.supplierId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM suppliers AS p WHERE p.supplierId = c.supplierId)
UNION ALL
SELECT 'C4', 'inventory', 'productId', c.inventoryId, 'no products.productId = ' || c.productId
FROM inventory AS c
WHERE c.productId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products AS p WHERE p.productId = c.productId)
UNION ALL
SELECT 'C4', 'order_lines', 'orderId', c.orderLineId, 'no sales_orders.orderId = ' || c.orderId
FROM order_lines AS c
WHERE c.orderId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_orders AS p WHERE p.orderId = c.orderId)
UNION ALL
SELECT 'C4', 'order_lines', 'productId', c.orderLineId, 'no products.productId = ' || c.productId
FROM order_lines AS c
WHERE c.productId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products AS p WHERE p.productId = c.productId)
)
UNION ALL
SELECT * FROM (
SELECT 'C5' AS rule, 'inventory' AS tableName, 'onHandQty' AS columnName, inventoryId AS rowKey,
       'onHandQty ' || CAST(onHandQty AS VARCHAR) AS detail
FROM inventory WHERE onHandQty < 0
)
UNION ALL
SELECT * FROM (
SELECT 'C6' AS rule, 'inventory' AS tableName, 'productId' AS columnName, productId AS rowKey,
       'stock rows: ' || CAST(COUNT(*) AS VARCHAR) AS detail
FROM inventory WHERE productId IS NOT NULL GROUP BY productId HAVING COUNT(*) > 1
)
UNION ALL
SELECT * FROM (
SELECT 'C7' AS rule, 'order_lines' AS tableName, 'requestedQty' AS columnName, orderLineId AS rowKey,
       'negative: ' || CAST(requestedQty AS VARCHAR) AS detail FROM order_lines WHERE requestedQty < 0
UNION ALL SELECT 'C7', 'order_lines', 'allocatedQty', orderLineId, 'negative: ' || CAST(allocatedQty AS VARCHAR)
FROM order_lines WHERE allocatedQty < 0
UNION ALL SELECT 'C7', 'order_lines', 'shortageQty', orderLineId, 'negative: ' || CAST(shortageQty AS VARCHAR)
FROM order_lines WHERE shortageQty < 0
)
UNION ALL
SELECT * FROM (
SELECT 'C8' AS rule, 'order_lines' AS tableName, 'allocatedQty' AS columnName, orderLineId AS rowKey,
       printf('allocated %d > requested %d', allocatedQty, requestedQty) AS detail
FROM order_lines WHERE allocatedQty > requestedQty
)
UNION ALL
SELECT * FROM (
SELECT 'C9' AS rule, 'order_lines' AS tableName, 'shortageQty' AS columnName, orderLineId AS rowKey,
       printf('stored %d, expected %d', shortageQty, requestedQty - allocatedQty) AS detail
FROM order_lines
WHERE requestedQty IS NOT NULL AND allocatedQty IS NOT NULL AND shortageQty IS NOT NULL
  AND allocatedQty <= requestedQty AND shortageQty <> requestedQty - allocatedQty
)
UNION ALL
SELECT * FROM (
WITH open_ids AS (SELECT DISTINCT orderId FROM sales_orders WHERE status = 'Open'),
alloc AS (
    SELECT productId, CAST(COALESCE(SUM(allocatedQty), 0) AS BIGINT) AS allocated
    FROM order_lines WHERE productId IS NOT NULL AND orderId IN (SELECT orderId FROM open_ids)
    GROUP BY productId
),
stock AS (
    SELECT productId, CAST(COALESCE(SUM(onHandQty), 0) AS BIGINT) AS stock
    FROM inventory WHERE productId IS NOT NULL GROUP BY productId
)
SELECT 'C10' AS rule, 'inventory' AS tableName, 'onHandQty' AS columnName, a.productId AS rowKey,
       printf('open allocation %d > stock %d', a.allocated, COALESCE(s.stock, 0)) AS detail
FROM alloc AS a LEFT JOIN stock AS s ON s.productId = a.productId
WHERE a.allocated > COALESCE(s.stock, 0)
)
) GROUP BY rule, tableName
