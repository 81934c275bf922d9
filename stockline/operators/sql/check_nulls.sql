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
