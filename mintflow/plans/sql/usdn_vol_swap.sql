-- USDN swap volume, always the input amount.
SELECT CAST(s.block_timestamp AS DATE) AS date, CAST(SUM(CAST(s.token_amount_in AS DECIMAL(38, 6))) AS DOUBLE) / 1e6 AS volume
FROM swaps s JOIN transactions t ON s.tx_id = t.tx_id AND t.tx_code = 0
WHERE s.block_timestamp >= TIMESTAMP '2025-03-05' AND (s.token_denom_in = 'uusdn' OR s.token_denom_out = 'uusdn')
GROUP BY 1
