-- Receivers of inbound USDC CCTP transfers.
SELECT CAST(c.block_timestamp AS DATE) AS activity_date, c.receiver AS user_address
FROM cctp_transactions c JOIN transactions t ON c.tx_id = t.tx_id AND t.tx_code = 0
WHERE c.block_timestamp >= TIMESTAMP '2023-11-17' AND c.dst_domain = '4' AND c.token_denom = 'uusdc' AND c.receiver IS NOT NULL
