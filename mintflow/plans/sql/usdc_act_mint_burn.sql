-- Signers of the chain's own mint and burn messages.
SELECT CAST(m.block_timestamp AS DATE) AS activity_date, CASE WHEN json_valid(m.message) AND json_type(m.message, '$.signer') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(m.message, '$.signer') END AS user_address
FROM tx_messages m JOIN transactions t ON m.tx_id = t.tx_id AND t.tx_code = 0
WHERE m.block_timestamp >= TIMESTAMP '2023-11-17' AND m.message_type IN ('/hub.fiattokenfactory.MsgMint', '/hub.fiattokenfactory.MsgBurn')
