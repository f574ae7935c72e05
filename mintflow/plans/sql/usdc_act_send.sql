-- Senders of bank sends whose first coin is USDC.
SELECT CAST(m.block_timestamp AS DATE) AS activity_date, CASE WHEN json_valid(m.message) AND json_type(m.message, '$.from_address') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(m.message, '$.from_address') END AS user_address
FROM tx_messages m JOIN transactions t ON m.tx_id = t.tx_id AND t.tx_code = 0
WHERE m.block_timestamp >= TIMESTAMP '2023-11-17' AND m.message_type = '/cosmos.bank.v1beta1.MsgSend'
  AND CASE WHEN json_valid(m.message) AND json_type(m.message, '$.amount[0].denom') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(m.message, '$.amount[0].denom') END = 'uusdc'
