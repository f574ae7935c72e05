-- Signers of portal transfers, vault locks and unlocks and yield claims; success on tx_id and height.
SELECT CAST(m.block_timestamp AS DATE) AS activity_date, CASE WHEN json_valid(m.message) AND json_type(m.message, '$.signer') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(m.message, '$.signer') END AS user_address
FROM tx_messages m JOIN transactions t ON m.tx_id = t.tx_id AND m.block_height = t.block_height AND t.tx_code = 0
WHERE m.block_timestamp >= TIMESTAMP '2025-03-01'
  AND m.message_type IN ('/hub.dollar.portal.v1.MsgTransfer', '/hub.dollar.vaults.v1.MsgLock',
                         '/hub.dollar.vaults.v1.MsgUnlock', '/hub.dollar.v1.MsgClaimYield')
