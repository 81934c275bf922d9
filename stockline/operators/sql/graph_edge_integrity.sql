WITH e AS (
SELECT 'supplies' AS type, supplierId AS src, productId AS dst FROM products WHERE supplierId IS NOT NULL AND productId IS NOT NULL
UNION ALL SELECT 'has_inventory', productId, inventoryId FROM inventory WHERE productId IS NOT NULL AND inventoryId IS NOT NULL
UNION ALL SELECT 'contains_line', orderId, orderLineId FROM order_lines WHERE orderId IS NOT NULL AND orderLineId IS NOT NULL
UNION ALL SELECT 'refers_to', orderLineId, productId FROM order_lines WHERE orderLineId IS NOT NULL AND productId IS NOT NULL
),
pairs AS (SELECT type, src, dst, COUNT(*) AS copies FROM e GROUP BY type, src, dst),
v AS (
    SELECT 'Suppliers' AS label, supplierId AS id FROM suppliers
    UNION SELECT 'Products', productId FROM products
    UNION SELECT 'InventoryItems', inventoryId FROM inventory
    UNION SELECT 'SalesOrders', orderId FROM sales_orders
    UNION SELECT 'OrderLines', orderLineId FROM order_lines
),
ends AS (
    SELECT 'supplies' AS type, 'Suppliers' AS srcLabel, 'Products' AS dstLabel
    UNION ALL SELECT 'has_inventory', 'Products', 'InventoryItems'
    UNION ALL SELECT 'contains_line', 'SalesOrders', 'OrderLines'
    UNION ALL SELECT 'refers_to', 'OrderLines', 'Products'
),
flagged AS (
    SELECT p.type, p.src, p.dst, p.copies,
           NOT EXISTS (SELECT 1 FROM v WHERE v.label = x.srcLabel AND v.id = p.src) AS missingSrc,
           NOT EXISTS (SELECT 1 FROM v WHERE v.label = x.dstLabel AND v.id = p.dst) AS missingDst
    FROM pairs AS p JOIN ends AS x ON x.type = p.type
)
SELECT * FROM flagged WHERE copies > 1 OR missingSrc OR missingDst
