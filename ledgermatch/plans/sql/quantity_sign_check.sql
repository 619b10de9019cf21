-- Stored trades whose quantity sign breaks the ledger's convention.
SELECT 'BANK' AS side, trade_number || '-' || CAST(fill_sequence AS VARCHAR) AS ref, product, direction, quantity
FROM fill_ledger WHERE quantity <= 0
UNION ALL
SELECT 'EXCHANGE', unique_id, product, direction, quantity FROM exchange_ledger
WHERE quantity = 0 OR (direction = 'SELL' AND quantity > 0) OR (direction = 'BUY' AND quantity < 0)
