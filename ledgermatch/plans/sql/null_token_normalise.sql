-- Raw bank lines with missing-value tokens as NULL.
WITH tok AS (
    SELECT *, CASE WHEN trade_date_aest IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE trade_date_aest END AS t_trade_date_aest, CASE WHEN trade_number IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE trade_number END AS t_trade_number, CASE WHEN fill_sequence IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE fill_sequence END AS t_fill_sequence, CASE WHEN product IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE product END AS t_product, CASE WHEN market IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE market END AS t_market, CASE WHEN direction IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE direction END AS t_direction, CASE WHEN quantity IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE quantity END AS t_quantity, CASE WHEN price IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE price END AS t_price, CASE WHEN counterparty IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE counterparty END AS t_counterparty, CASE WHEN fee IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE fee END AS t_fee
    FROM fill_rows
)
SELECT file_name, line_no, t_trade_date_aest AS trade_date_aest, t_trade_number AS trade_number, t_fill_sequence AS fill_sequence, t_product AS product, t_market AS market, t_direction AS direction, t_quantity AS quantity, t_price AS price, t_counterparty AS counterparty, t_fee AS fee FROM tok
