-- CCTP volume from the cut-over, successful transactions.
SELECT CAST(c.block_timestamp AS DATE) AS date, CAST(SUM(CAST(c.token_amount AS DECIMAL(38, 6))) AS DOUBLE) / 1e6 AS volume
FROM cctp_transactions c JOIN transactions t ON c.tx_id = t.tx_id AND t.tx_code = 0
WHERE c.block_timestamp >= TIMESTAMP '2024-11-01' AND c.src_domain <> c.dst_domain
  AND ((c.dst_domain = '4' AND c.token_denom = 'uusdc')
    OR (c.src_domain = '4' AND c.token_denom = '5c3f0e9a7b21d4c86e0f93a1b7d25c48e6a90f13b2c7d58e41a6f09b3c2d7e15'))
GROUP BY 1
