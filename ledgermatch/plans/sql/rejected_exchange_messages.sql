-- Exchange messages lacking a required field.
SELECT msg_seq, unique_id,
    CASE WHEN product IS NULL THEN 'missing product' WHEN direction IS NULL THEN 'missing direction'
         WHEN quantity IS NULL THEN 'missing quantity' WHEN trade_price IS NULL THEN 'missing trade_price'
         ELSE 'missing trade_date_utc' END AS reject_reason
FROM exchange_trades WHERE NOT (product IS NOT NULL AND direction IS NOT NULL AND quantity IS NOT NULL AND trade_price IS NOT NULL AND trade_date_utc IS NOT NULL)
