-- Vault locks and unlocks, both positive; strict scalar amount.
SELECT CAST(m.block_timestamp AS DATE) AS date,
       CAST(SUM(CASE WHEN v IS NOT NULL AND TRY_CAST(v AS DECIMAL(38, 6)) IS NULL THEN error('not a number')
                     ELSE TRY_CAST(v AS DECIMAL(38, 6)) END) AS DOUBLE) / 1e6 AS volume
FROM (SELECT tx_id, block_timestamp,
             CASE WHEN json_valid(message) AND json_type(message, '$.amount') NOT IN ('OBJECT', 'ARRAY')
                  THEN json_extract_string(message, '$.amount') END AS v
      FROM tx_messages
      WHERE message_type IN ('/hub.dollar.vaults.v1.MsgLock', '/hub.dollar.vaults.v1.MsgUnlock')
        AND block_timestamp >= TIMESTAMP '2025-03-05') m
JOIN transactions t ON m.tx_id = t.tx_id AND t.tx_code = 0
GROUP BY 1
