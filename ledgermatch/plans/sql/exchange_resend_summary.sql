-- Exchange messages, invalid messages and ignored repeats per arrival day.
WITH valid_msg AS (
    SELECT * FROM exchange_trades WHERE product IS NOT NULL AND direction IS NOT NULL AND quantity IS NOT NULL AND trade_price IS NOT NULL AND trade_date_utc IS NOT NULL
), first_msg AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY msg_seq) AS rn FROM valid_msg) WHERE rn = 1
), new_exchange_ledger AS (
    SELECT unique_id, product, trade_type, direction, quantity, trade_price, counterparty, trade_date_utc, created_at, updated_at FROM exchange_ledger
    UNION ALL
    SELECT unique_id, product, trade_type, direction, quantity, trade_price, counterparty, trade_date_utc, TIMESTAMP '2026-03-01 00:00:00' AS created_at, TIMESTAMP '2026-03-01 00:00:00' AS updated_at
    FROM first_msg m WHERE NOT EXISTS (SELECT 1 FROM exchange_ledger s WHERE s.unique_id = m.unique_id)
),
ignored AS (
    SELECT v.msg_seq,
        CASE WHEN s.unique_id IS NOT NULL THEN
            v.product IS DISTINCT FROM s.product OR v.trade_type IS DISTINCT FROM s.trade_type OR v.direction IS DISTINCT FROM s.direction
            OR v.quantity IS DISTINCT FROM s.quantity OR v.trade_price IS DISTINCT FROM s.trade_price
            OR v.counterparty IS DISTINCT FROM s.counterparty OR v.trade_date_utc IS DISTINCT FROM s.trade_date_utc
        ELSE
            v.product IS DISTINCT FROM f.product OR v.trade_type IS DISTINCT FROM f.trade_type OR v.direction IS DISTINCT FROM f.direction
            OR v.quantity IS DISTINCT FROM f.quantity OR v.trade_price IS DISTINCT FROM f.trade_price
            OR v.counterparty IS DISTINCT FROM f.counterparty OR v.trade_date_utc IS DISTINCT FROM f.trade_date_utc
        END AS differs
    FROM valid_msg v JOIN first_msg f ON v.unique_id = f.unique_id
    LEFT JOIN exchange_ledger s ON v.unique_id = s.unique_id
    WHERE s.unique_id IS NOT NULL OR v.msg_seq <> f.msg_seq
)
SELECT CAST(t.received_at AS DATE) AS received_date, COUNT(*) AS messages,
    COUNT(*) FILTER (WHERE NOT (product IS NOT NULL AND direction IS NOT NULL AND quantity IS NOT NULL AND trade_price IS NOT NULL AND trade_date_utc IS NOT NULL)) AS invalid,
    COUNT(*) FILTER (WHERE i.differs = false) AS repeated_unchanged,
    COUNT(*) FILTER (WHERE i.differs = true) AS repeated_changed
FROM exchange_trades t LEFT JOIN ignored i ON t.msg_seq = i.msg_seq
GROUP BY ALL
