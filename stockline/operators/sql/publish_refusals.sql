WITH counted AS (
    SELECT COUNT(*) AS rowsRead, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM suppliers)) AS kept FROM suppliers
    UNION ALL SELECT COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) FROM products
    UNION ALL SELECT COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory)) FROM inventory
    UNION ALL SELECT COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_orders)) FROM sales_orders
    UNION ALL SELECT COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_lines)) FROM order_lines
)
SELECT a.attempt, a.attempt <> 'none' AS refused, CAST(SUM(CASE WHEN a.attempt = 'none' THEN kept ELSE rowsRead END) AS BIGINT) AS rowCount
FROM counted, (VALUES
    ('no_confirmation'), ('wrong_confirmation'), ('unknown_mode'), ('unsafe_namespace'), ('missing_table'),
    ('create_over_existing'), ('foreign_owner'), ('external_table'), ('other_schema'), ('none')
) AS a(attempt)
GROUP BY a.attempt
