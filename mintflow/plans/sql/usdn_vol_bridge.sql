-- USDN bridged over any protocol, any parties.
SELECT CAST(b.block_timestamp AS DATE) AS date, CAST(SUM(CAST(b.token_amount AS DECIMAL(38, 6))) AS DOUBLE) / 1e6 AS volume
FROM bridge_transfers b JOIN transactions t ON b.tx_id = t.tx_id AND t.tx_code = 0
WHERE b.token_denom = 'uusdn' AND b.block_timestamp >= TIMESTAMP '2025-03-05'
GROUP BY 1
