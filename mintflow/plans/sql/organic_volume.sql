-- Daily transfer volume, that of senders with more than 30 transfers in 30 days, and the largest hop of each transaction of the others.
WITH sends AS (
  SELECT DISTINCT * FROM tx_messages
  WHERE message_type = '/cosmos.bank.v1beta1.MsgSend' AND json_valid(message) AND json_type(message, '$.amount') = 'ARRAY'),
coins AS (
  SELECT tx_id, block_timestamp, message, UNNEST(json_extract(message, '$.amount[*]')) AS coin FROM sends),
moves AS (
  SELECT tx_id, block_timestamp, 'send' AS channel, NULL AS route, json_extract_string(coin, '$.denom') AS denom,
         json_extract_string(message, '$.from_address') AS sender, json_extract_string(message, '$.to_address') AS receiver,
         json_extract_string(coin, '$.amount') AS amount
  FROM coins
  UNION ALL
  SELECT tx_id, block_timestamp, 'bridge', COALESCE(source_channel, protocol), token_denom, sender, receiver, CAST(token_amount AS VARCHAR)
  FROM (SELECT DISTINCT * FROM bridge_transfers)
  UNION ALL
  SELECT tx_id, block_timestamp, 'cctp', CASE WHEN dst_domain = '4' THEN src_domain ELSE dst_domain END, 'uusdc', sender, receiver, CAST(token_amount AS VARCHAR)
  FROM (SELECT DISTINCT * FROM cctp_transactions)
  WHERE src_domain <> dst_domain AND (dst_domain = '4' AND token_denom = 'uusdc'
        OR src_domain = '4' AND token_denom = '5c3f0e9a7b21d4c86e0f93a1b7d25c48e6a90f13b2c7d58e41a6f09b3c2d7e15')),
transfers AS (
  SELECT CAST(block_timestamp AS DATE) AS date, tx_id, channel, route, CASE denom WHEN 'uusdc' THEN 'USDC' ELSE 'USDN' END AS token,
         sender, receiver, CAST(amount AS HUGEINT) AS micro
  FROM moves
  WHERE denom IN ('uusdc', 'uusdn') AND sender IS NOT NULL AND receiver IS NOT NULL AND regexp_full_match(amount, '[0-9]{1,18}')
        AND tx_id IN (SELECT tx_id FROM transactions WHERE tx_code = 0)),
moved AS (SELECT * FROM transfers WHERE sender <> receiver),
days AS (SELECT DISTINCT token, sender, date FROM moved),
busy AS (
  SELECT d.token, d.sender, d.date FROM days d JOIN moved m
    ON m.token = d.token AND m.sender = d.sender AND m.date BETWEEN d.date - 29 AND d.date
  GROUP BY ALL HAVING count(*) > 30),
marked AS (
  SELECT m.*, b.sender IS NOT NULL AS busy,
         row_number() OVER (PARTITION BY m.tx_id, m.token, m.date ORDER BY m.micro DESC, m.sender) = 1 AS largest
  FROM moved m LEFT JOIN busy b USING (token, sender, date))
SELECT token, date, CAST(sum(micro) AS DOUBLE) / 1e6 AS total_volume,
       COALESCE(CAST(sum(micro) FILTER (busy) AS DOUBLE), 0) / 1e6 AS busy_volume,
       COALESCE(CAST(sum(micro) FILTER (largest AND NOT busy) AS DOUBLE), 0) / 1e6 AS organic_volume,
       count(DISTINCT sender) FILTER (largest AND NOT busy) AS organic_senders
FROM marked GROUP BY token, date
