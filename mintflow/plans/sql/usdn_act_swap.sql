-- Senders of swaps with USDN on either side, no success check.
SELECT CAST(block_timestamp AS DATE) AS activity_date, sender AS user_address
FROM swaps WHERE block_timestamp >= TIMESTAMP '2025-03-01' AND (token_denom_in = 'uusdn' OR token_denom_out = 'uusdn')
  AND sender IS NOT NULL
