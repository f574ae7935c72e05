-- IBC USDC transfers touching a home address, self-transfers excluded.
SELECT CAST(b.block_timestamp AS DATE) AS date, CAST(SUM(CAST(b.token_amount AS DECIMAL(38, 6))) AS DOUBLE) / 1e6 AS volume
FROM bridge_transfers b JOIN transactions t ON b.tx_id = t.tx_id AND t.tx_code = 0
WHERE b.block_timestamp >= TIMESTAMP '2023-11-17' AND b.protocol = 'ibc' AND b.token_denom = 'uusdc'
  AND (starts_with(b.sender, 'hub') OR starts_with(b.receiver, 'hub')) AND b.sender <> b.receiver
GROUP BY 1
