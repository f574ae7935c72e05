-- Senders of outbound USDC CCTP transfers.
SELECT CAST(c.block_timestamp AS DATE) AS activity_date, c.sender AS user_address
FROM cctp_transactions c JOIN transactions t ON c.tx_id = t.tx_id AND t.tx_code = 0
WHERE c.block_timestamp >= TIMESTAMP '2023-11-17' AND c.src_domain = '4'
  AND c.token_denom = '5c3f0e9a7b21d4c86e0f93a1b7d25c48e6a90f13b2c7d58e41a6f09b3c2d7e15' AND c.sender IS NOT NULL
