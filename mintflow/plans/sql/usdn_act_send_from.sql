-- Senders of bank sends, one row per USDN coin; success on tx_id and height.
WITH coins AS (
  SELECT m.block_timestamp, CASE WHEN json_valid(m.message) AND json_type(m.message, '$.from_address') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(m.message, '$.from_address') END AS address, UNNEST(json_extract(m.message, '$.amount[*]')) AS coin
  FROM tx_messages m JOIN transactions t ON m.tx_id = t.tx_id AND m.block_height = t.block_height AND t.tx_code = 0
  WHERE m.block_timestamp >= TIMESTAMP '2025-03-01' AND m.message_type = '/cosmos.bank.v1beta1.MsgSend'
    AND json_valid(m.message) AND json_type(m.message, '$.amount') = 'ARRAY')
SELECT CAST(block_timestamp AS DATE) AS activity_date, address AS user_address FROM coins
WHERE CASE WHEN json_type(coin, '$.denom') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(coin, '$.denom') END = 'uusdn'
