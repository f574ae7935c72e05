-- USDC coins of bank sends between two distinct home addresses; strict amounts.
WITH msgs AS (
  SELECT tx_id, block_timestamp, message,
         CASE WHEN json_valid(message) AND json_type(message, '$.from_address') NOT IN ('OBJECT', 'ARRAY')
              THEN json_extract_string(message, '$.from_address') END AS f,
         CASE WHEN json_valid(message) AND json_type(message, '$.to_address') NOT IN ('OBJECT', 'ARRAY')
              THEN json_extract_string(message, '$.to_address') END AS t,
         CASE WHEN json_valid(message) THEN json_type(message, '$.amount') END AS amount_type
  FROM tx_messages
  WHERE message_type = '/cosmos.bank.v1beta1.MsgSend' AND block_timestamp >= TIMESTAMP '2023-11-17'),
kept AS (
  SELECT m.* FROM msgs m JOIN transactions x ON m.tx_id = x.tx_id AND x.tx_code = 0
  WHERE starts_with(f, 'hub') AND starts_with(t, 'hub') AND f <> t),
coins AS (
  SELECT block_timestamp, UNNEST(json_extract(message, '$.amount[*]')) AS coin FROM kept WHERE amount_type = 'ARRAY'),
terms AS (
  SELECT block_timestamp, CASE WHEN json_type(coin, '$.amount') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(coin, '$.amount') END AS v
  FROM coins
  WHERE CASE WHEN json_type(coin, '$.denom') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(coin, '$.denom') END = 'uusdc'),
bad AS (
  SELECT count(*) AS n FROM kept WHERE amount_type IS NOT NULL AND amount_type NOT IN ('ARRAY', 'NULL'))
SELECT CAST(block_timestamp AS DATE) AS date,
       CAST(SUM(CASE WHEN (SELECT n FROM bad) > 0 THEN error('amount is not an array')
                     WHEN v IS NOT NULL AND TRY_CAST(v AS DECIMAL(38, 6)) IS NULL THEN error('not a number')
                     ELSE TRY_CAST(v AS DECIMAL(38, 6)) END) AS DOUBLE) / 1e6 AS volume
FROM terms GROUP BY 1
