-- Daily active, new and cumulative USDC users on home addresses.
WITH leg0 AS (
  SELECT CAST(b.block_timestamp AS DATE) AS activity_date, b.sender AS user_address
  FROM bridge_transfers b JOIN transactions t ON b.tx_id = t.tx_id AND t.tx_code = 0
  WHERE b.token_denom = 'uusdc' AND b.block_timestamp >= TIMESTAMP '2023-11-17' AND starts_with(b.sender, 'hub')
),
leg1 AS (
  SELECT CAST(b.block_timestamp AS DATE) AS activity_date, b.receiver AS user_address
  FROM bridge_transfers b JOIN transactions t ON b.tx_id = t.tx_id AND t.tx_code = 0
  WHERE b.token_denom = 'uusdc' AND b.block_timestamp >= TIMESTAMP '2023-11-17' AND starts_with(b.receiver, 'hub')
),
leg2 AS (
  SELECT CAST(c.block_timestamp AS DATE) AS activity_date, c.receiver AS user_address
  FROM cctp_transactions c JOIN transactions t ON c.tx_id = t.tx_id AND t.tx_code = 0
  WHERE c.block_timestamp >= TIMESTAMP '2023-11-17' AND c.dst_domain = '4' AND c.token_denom = 'uusdc' AND c.receiver IS NOT NULL
),
leg3 AS (
  SELECT CAST(c.block_timestamp AS DATE) AS activity_date, c.sender AS user_address
  FROM cctp_transactions c JOIN transactions t ON c.tx_id = t.tx_id AND t.tx_code = 0
  WHERE c.block_timestamp >= TIMESTAMP '2023-11-17' AND c.src_domain = '4'
    AND c.token_denom = '5c3f0e9a7b21d4c86e0f93a1b7d25c48e6a90f13b2c7d58e41a6f09b3c2d7e15' AND c.sender IS NOT NULL
),
leg4 AS (
  SELECT CAST(m.block_timestamp AS DATE) AS activity_date, CASE WHEN json_valid(m.message) AND json_type(m.message, '$.signer') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(m.message, '$.signer') END AS user_address
  FROM tx_messages m JOIN transactions t ON m.tx_id = t.tx_id AND t.tx_code = 0
  WHERE m.block_timestamp >= TIMESTAMP '2023-11-17' AND m.message_type IN ('/hub.fiattokenfactory.MsgMint', '/hub.fiattokenfactory.MsgBurn')
),
leg5 AS (
  SELECT CAST(m.block_timestamp AS DATE) AS activity_date, CASE WHEN json_valid(m.message) AND json_type(m.message, '$.from_address') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(m.message, '$.from_address') END AS user_address
  FROM tx_messages m JOIN transactions t ON m.tx_id = t.tx_id AND t.tx_code = 0
  WHERE m.block_timestamp >= TIMESTAMP '2023-11-17' AND m.message_type = '/cosmos.bank.v1beta1.MsgSend'
    AND CASE WHEN json_valid(m.message) AND json_type(m.message, '$.amount[0].denom') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(m.message, '$.amount[0].denom') END = 'uusdc'
),
leg6 AS (
  SELECT CAST(s.block_timestamp AS DATE) AS activity_date, s.sender AS user_address
  FROM swaps s JOIN transactions t ON s.tx_id = t.tx_id AND t.tx_code = 0
  WHERE s.block_timestamp >= TIMESTAMP '2023-11-17' AND (s.token_denom_in = 'uusdc' OR s.token_denom_out = 'uusdc')
    AND starts_with(s.sender, 'hub')
),
pairs AS (
  SELECT DISTINCT activity_date AS date, user_address AS address FROM (
  SELECT activity_date, user_address FROM leg0
  UNION ALL SELECT activity_date, user_address FROM leg1
  UNION ALL SELECT activity_date, user_address FROM leg2
  UNION ALL SELECT activity_date, user_address FROM leg3
  UNION ALL SELECT activity_date, user_address FROM leg4
  UNION ALL SELECT activity_date, user_address FROM leg5
  UNION ALL SELECT activity_date, user_address FROM leg6)
  WHERE user_address IS NOT NULL AND starts_with(user_address, 'hub')),
first AS (
  SELECT address, MIN(date) AS first_day FROM pairs GROUP BY address),
daily AS (
  SELECT p.date, COUNT(*) AS daily_active_users, COUNT(*) FILTER (WHERE p.date = f.first_day) AS new_users
  FROM pairs p JOIN first f USING (address) GROUP BY p.date)
SELECT date, daily_active_users, new_users,
       CAST(SUM(new_users) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_users
FROM daily ORDER BY date DESC
