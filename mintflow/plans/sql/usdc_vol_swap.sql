-- USDC swap volume on the USDC side, input first.
SELECT CAST(s.block_timestamp AS DATE) AS date,
       CAST(SUM(CAST(CASE WHEN s.token_denom_in = 'uusdc' THEN s.token_amount_in
                          WHEN s.token_denom_out = 'uusdc' THEN s.token_amount_out ELSE 0 END AS DECIMAL(38, 6))) AS DOUBLE) / 1e6 AS volume
FROM swaps s JOIN transactions t ON s.tx_id = t.tx_id AND t.tx_code = 0
WHERE s.block_timestamp >= TIMESTAMP '2023-11-17' AND (s.token_denom_in = 'uusdc' OR s.token_denom_out = 'uusdc')
GROUP BY 1
