-- What left for each outside chain, came back and is still there; CCTP inflows before the cut-over are read from events.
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
minted AS (
  SELECT DISTINCT * FROM message_events
  WHERE event_type = 'circle.cctp.v1.MintAndWithdraw' AND attribute_key = 'amount' AND block_timestamp < TIMESTAMP '2024-11-01'
        AND regexp_full_match(replace(attribute_value, '"', ''), '[0-9]{1,18}') AND tx_id IN (SELECT tx_id FROM transactions WHERE tx_code = 0)),
origins AS (
  SELECT tx_id, msg_index, min(replace(attribute_value, '"', '')) AS domain FROM message_events
  WHERE event_type = 'circle.cctp.v1.MessageReceived' AND attribute_key = 'source_domain' GROUP BY ALL),
flows AS (
  SELECT token, channel, route, date, CASE WHEN starts_with(sender, 'hub') THEN micro ELSE 0 END AS o, CASE WHEN starts_with(receiver, 'hub') THEN micro ELSE 0 END AS i
  FROM transfers
  WHERE channel <> 'send' AND starts_with(sender, 'hub') <> starts_with(receiver, 'hub')
        AND NOT (channel = 'cctp' AND starts_with(receiver, 'hub') AND date < DATE '2024-11-01')
  UNION ALL
  SELECT 'USDC', 'cctp', COALESCE(domain, 'unknown'), CAST(block_timestamp AS DATE), 0, CAST(replace(attribute_value, '"', '') AS HUGEINT)
  FROM minted LEFT JOIN origins USING (tx_id, msg_index)),
daily AS (SELECT token, channel, route, date, sum(o) AS o, sum(i) AS i FROM flows GROUP BY ALL)
SELECT token, channel, route, date, CAST(o AS DOUBLE) / 1e6 AS outflow, CAST(i AS DOUBLE) / 1e6 AS inflow,
       CAST(sum(o - i) OVER (PARTITION BY token, channel, route ORDER BY date) AS DOUBLE) / 1e6 AS position
FROM daily
