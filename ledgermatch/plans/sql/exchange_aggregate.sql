-- Stored exchange trades totalled per product, counterparty, UTC day and direction.
SELECT product, counterparty, CAST(trade_date_utc AS DATE) AS trade_date, direction,
    CAST(SUM(ABS(quantity)) AS DECIMAL(25,4)) AS exch_qty,
    CAST(SUM(CAST(trade_price AS DECIMAL(20,4)) * ABS(quantity)) AS DECIMAL(38,8)) AS exch_value,
    COUNT(*) AS exch_record_count, string_agg(unique_id, ', ' ORDER BY unique_id) AS exch_refs
FROM exchange_ledger GROUP BY ALL
