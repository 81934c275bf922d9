SELECT 'suppliers' AS tableName, COUNT(*) AS rowsRead, COUNT(*) AS rowsKept, CAST(0 AS BIGINT) AS rowsQuarantined FROM suppliers
UNION ALL SELECT 'products', COUNT(*), COUNT(*), 0 FROM products
UNION ALL SELECT 'inventory', COUNT(*), COUNT(*), 0 FROM inventory
UNION ALL SELECT 'sales_orders', COUNT(*), COUNT(*), 0 FROM sales_orders
UNION ALL SELECT 'order_lines', COUNT(*), COUNT(*), 0 FROM order_lines
UNION ALL SELECT 'receipts', COUNT(*),
       COUNT(*) FILTER (WHERE regexp_full_match(receivedAt, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$') AND TRY_CAST(receivedAt AS TIMESTAMPTZ) IS NOT NULL),
       COUNT(*) FILTER (WHERE receivedAt IS NULL OR NOT regexp_full_match(receivedAt, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$') OR TRY_CAST(receivedAt AS TIMESTAMPTZ) IS NULL)
FROM receipts
