-- Home-address USDC bridge receivers, successful transactions, duplicates kept.
SELECT CAST(b.block_timestamp AS DATE) AS activity_date, b.receiver AS user_address
FROM bridge_transfers b JOIN transactions t ON b.tx_id = t.tx_id AND t.tx_code = 0
WHERE b.token_denom = 'uusdc' AND b.block_timestamp >= TIMESTAMP '2023-11-17' AND starts_with(b.receiver, 'hub')
