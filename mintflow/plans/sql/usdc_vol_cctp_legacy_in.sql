-- Inbound CCTP before the cut-over, from mint-and-withdraw events with an all-digit amount.
SELECT CAST(m.block_timestamp AS DATE) AS date,
       CAST(SUM(CAST(replace(m.attribute_value, '"', '') AS DECIMAL(38, 6))) AS DOUBLE) / 1e6 AS volume
FROM message_events m JOIN transactions t ON m.tx_id = t.tx_id AND t.tx_code = 0
WHERE m.event_type = 'circle.cctp.v1.MintAndWithdraw' AND m.attribute_key = 'amount'
  AND m.block_timestamp >= TIMESTAMP '2023-11-17' AND m.block_timestamp < TIMESTAMP '2024-11-01'
  AND regexp_full_match(replace(m.attribute_value, '"', ''), '[0-9]+')
GROUP BY 1
