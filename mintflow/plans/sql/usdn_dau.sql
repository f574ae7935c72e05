-- Daily active, new and cumulative USDN users, any prefix.
WITH leg0 AS (
  SELECT CAST(block_timestamp AS DATE) AS activity_date, sender AS user_address
  FROM bridge_transfers WHERE token_denom = 'uusdn' AND block_timestamp >= TIMESTAMP '2025-03-01' AND sender IS NOT NULL
),
leg1 AS (
  SELECT CAST(block_timestamp AS DATE) AS activity_date, receiver AS user_address
  FROM bridge_transfers WHERE token_denom = 'uusdn' AND block_timestamp >= TIMESTAMP '2025-03-01' AND receiver IS NOT NULL
),
leg2 AS (
  SELECT CAST(block_timestamp AS DATE) AS activity_date, sender AS user_address
  FROM swaps WHERE block_timestamp >= TIMESTAMP '2025-03-01' AND (token_denom_in = 'uusdn' OR token_denom_out = 'uusdn')
    AND sender IS NOT NULL
),
leg3 AS (
  SELECT CAST(block_timestamp AS DATE) AS activity_date, replace(attribute_value, '"', '') AS user_address
  FROM block_events WHERE event_type = 'hub.dollar.portal.v1.MTokenReceived' AND attribute_key = 'recipient'
    AND block_timestamp >= TIMESTAMP '2025-03-01'
),
leg4 AS (
  SELECT CAST(m.block_timestamp AS DATE) AS activity_date, CASE WHEN json_valid(m.message) AND json_type(m.message, '$.signer') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(m.message, '$.signer') END AS user_address
  FROM tx_messages m JOIN transactions t ON m.tx_id = t.tx_id AND m.block_height = t.block_height AND t.tx_code = 0
  WHERE m.block_timestamp >= TIMESTAMP '2025-03-01'
    AND m.message_type IN ('/hub.dollar.portal.v1.MsgTransfer', '/hub.dollar.vaults.v1.MsgLock',
                           '/hub.dollar.vaults.v1.MsgUnlock', '/hub.dollar.v1.MsgClaimYield')
),
coins5 AS (
  SELECT m.block_timestamp, CASE WHEN json_valid(m.message) AND json_type(m.message, '$.from_address') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(m.message, '$.from_address') END AS address, UNNEST(json_extract(m.message, '$.amount[*]')) AS coin
  FROM tx_messages m JOIN transactions t ON m.tx_id = t.tx_id AND m.block_height = t.block_height AND t.tx_code = 0
  WHERE m.block_timestamp >= TIMESTAMP '2025-03-01' AND m.message_type = '/cosmos.bank.v1beta1.MsgSend'
    AND json_valid(m.message) AND json_type(m.message, '$.amount') = 'ARRAY'),
leg5 AS (
  SELECT CAST(block_timestamp AS DATE) AS activity_date, address AS user_address FROM coins5
  WHERE CASE WHEN json_type(coin, '$.denom') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(coin, '$.denom') END = 'uusdn'
),
coins6 AS (
  SELECT m.block_timestamp, CASE WHEN json_valid(m.message) AND json_type(m.message, '$.to_address') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(m.message, '$.to_address') END AS address, UNNEST(json_extract(m.message, '$.amount[*]')) AS coin
  FROM tx_messages m JOIN transactions t ON m.tx_id = t.tx_id AND m.block_height = t.block_height AND t.tx_code = 0
  WHERE m.block_timestamp >= TIMESTAMP '2025-03-01' AND m.message_type = '/cosmos.bank.v1beta1.MsgSend'
    AND json_valid(m.message) AND json_type(m.message, '$.amount') = 'ARRAY'),
leg6 AS (
  SELECT CAST(block_timestamp AS DATE) AS activity_date, address AS user_address FROM coins6
  WHERE CASE WHEN json_type(coin, '$.denom') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(coin, '$.denom') END = 'uusdn'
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
  WHERE user_address IS NOT NULL),
first AS (
  SELECT address, MIN(date) AS first_day FROM pairs GROUP BY address),
daily AS (
  SELECT p.date, COUNT(*) AS daily_active_users, COUNT(*) FILTER (WHERE p.date = f.first_day) AS new_users
  FROM pairs p JOIN first f USING (address) GROUP BY p.date)
SELECT date, daily_active_users, new_users,
       CAST(SUM(new_users) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_users
FROM daily ORDER BY date DESC
