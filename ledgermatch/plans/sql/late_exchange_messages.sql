-- Exchange messages received more than 24 hours after the trade.
SELECT msg_seq, unique_id, trade_date_utc, received_at,
    CAST((epoch_us(received_at) - epoch_us(trade_date_utc)) // 3600000000 AS BIGINT) AS hours_late
FROM exchange_trades
WHERE trade_date_utc IS NOT NULL AND epoch_us(received_at) - epoch_us(trade_date_utc) > 24 * 3600000000
