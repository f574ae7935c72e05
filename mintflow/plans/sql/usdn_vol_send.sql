-- USDN coins of bank sends, any addresses; a non-array amount gives no coin.
WITH coins AS (
  SELECT m.block_timestamp, UNNEST(json_extract(m.message, '$.amount[*]')) AS coin
  FROM tx_messages m JOIN transactions t ON m.tx_id = t.tx_id AND t.tx_code = 0
  WHERE m.message_type = '/cosmos.bank.v1beta1.MsgSend' AND m.block_timestamp >= TIMESTAMP '2025-03-05'
    AND json_valid(m.message) AND json_type(m.message, '$.amount') = 'ARRAY'),
terms AS (
  SELECT block_timestamp, CASE WHEN json_type(coin, '$.amount') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(coin, '$.amount') END AS v
  FROM coins
  WHERE CASE WHEN json_type(coin, '$.denom') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(coin, '$.denom') END = 'uusdn')
SELECT CAST(block_timestamp AS DATE) AS date,
       CAST(SUM(CASE WHEN v IS NOT NULL AND TRY_CAST(v AS DECIMAL(38, 6)) IS NULL THEN error('not a number')
                     ELSE TRY_CAST(v AS DECIMAL(38, 6)) END) AS DOUBLE) / 1e6 AS volume
FROM terms GROUP BY 1
