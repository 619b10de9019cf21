-- Stored bank fills totalled per product, counterparty, Sydney day and direction.
SELECT product, counterparty, trade_date_aest AS trade_date, direction,
    CAST(SUM(quantity) AS DECIMAL(25,4)) AS bank_qty, CAST(SUM(total_value) AS DECIMAL(25,4)) AS bank_value,
    COUNT(*) AS bank_record_count,
    string_agg(trade_number || '-' || CAST(fill_sequence AS VARCHAR), ', '
               ORDER BY trade_number || '-' || CAST(fill_sequence AS VARCHAR)) AS bank_refs
FROM fill_ledger GROUP BY ALL
