SELECT g.orderId,
       EXISTS (SELECT 1 FROM order_lines AS l WHERE l.orderId = g.orderId AND l.requestedQty > l.allocatedQty) AS hasShortage
FROM (SELECT DISTINCT orderId FROM sales_orders WHERE orderId IS NOT NULL) AS g
