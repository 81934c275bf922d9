SELECT DISTINCT ON (receiptId) receiptId, orderLineId, qty, receivedAt, loadedAt
FROM receipts
ORDER BY receiptId, loadedAt, orderLineId NULLS FIRST, qty NULLS FIRST, receivedAt NULLS FIRST
