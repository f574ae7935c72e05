-- Home-address senders of swaps with USDC on either side.
SELECT CAST(s.block_timestamp AS DATE) AS activity_date, s.sender AS user_address
FROM swaps s JOIN transactions t ON s.tx_id = t.tx_id AND t.tx_code = 0
WHERE s.block_timestamp >= TIMESTAMP '2023-11-17' AND (s.token_denom_in = 'uusdc' OR s.token_denom_out = 'uusdc')
  AND starts_with(s.sender, 'hub')
