-- UTC calendar date of each stored exchange trade.
SELECT unique_id, CAST(trade_date_utc AS DATE) AS trade_date FROM exchange_ledger
