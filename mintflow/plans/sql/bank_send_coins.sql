-- Bank sends flattened to one row per coin.
WITH msgs AS (
  SELECT tx_id, msg_index, block_timestamp, message,
         CASE WHEN json_type(message, '$.from_address') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(message, '$.from_address') END AS from_address,
         CASE WHEN json_type(message, '$.to_address') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(message, '$.to_address') END AS to_address
  FROM tx_messages
  WHERE message_type = '/cosmos.bank.v1beta1.MsgSend' AND json_valid(message) AND json_type(message, '$.amount') = 'ARRAY'),
coins AS (
  SELECT tx_id, msg_index, block_timestamp, from_address, to_address,
         UNNEST(json_extract(message, '$.amount[*]')) AS coin,
         UNNEST(range(CAST(json_array_length(message, '$.amount') AS BIGINT))) AS coin_index
  FROM msgs)
SELECT tx_id, msg_index, CAST(coin_index AS INTEGER) AS coin_index, block_timestamp, from_address, to_address,
       json_extract_string(coin, '$.denom') AS denom, json_extract_string(coin, '$.amount') AS amount
FROM coins
