-- USDN bridge senders, any protocol or prefix, no success check.
SELECT CAST(block_timestamp AS DATE) AS activity_date, sender AS user_address
FROM bridge_transfers WHERE token_denom = 'uusdn' AND block_timestamp >= TIMESTAMP '2025-03-01' AND sender IS NOT NULL
