-- Daily USDC flows, zero-filled, with the running balance in micro-units.
WITH facts AS (
  SELECT CAST(block_timestamp AS DATE) AS date,
         CASE WHEN event_type LIKE '%MsgMint' THEN 'mint' ELSE 'burn' END AS kind,
         TRY_CAST(CASE WHEN json_valid(attribute_value) AND json_type(attribute_value, '$.amount') NOT IN ('OBJECT', 'ARRAY')
                       THEN json_extract_string(attribute_value, '$.amount') END AS DECIMAL(38, 6)) AS amount
  FROM message_events
  WHERE event_type IN ('hub.fiattokenfactory.MsgMint', 'circle.fiattokenfactory.v1.MsgMint',
                       'hub.fiattokenfactory.MsgBurn', 'circle.fiattokenfactory.v1.MsgBurn')
    AND attribute_key = 'amount'),
daily AS (
  SELECT date, COALESCE(SUM(CASE WHEN kind = 'mint' THEN amount END), 0) AS minted,
         COALESCE(SUM(CASE WHEN kind = 'burn' THEN amount END), 0) AS burned
  FROM facts GROUP BY date)
SELECT date, CAST(minted AS DOUBLE) / 1e6 AS daily_minted, CAST(burned AS DOUBLE) / 1e6 AS daily_burned,
       CAST(minted - burned AS DOUBLE) / 1e6 AS daily_net_flow,
       CAST(SUM(minted - burned) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS DOUBLE) / 1e6 AS total_circulating
FROM daily ORDER BY date
