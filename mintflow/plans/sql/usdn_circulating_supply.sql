-- Daily USDN flows (mint + yield - burn), zero-filled, running balance, from the USDN start.
WITH raw AS (
  SELECT block_timestamp, 'mint' AS kind, replace(attribute_value, '"', '') AS v FROM block_events
  WHERE event_type = 'hub.dollar.portal.v1.MTokenReceived' AND attribute_key = 'amount' AND block_timestamp >= TIMESTAMP '2025-03-01'
  UNION ALL
  SELECT block_timestamp, 'yield', replace(attribute_value, '"', '') FROM block_events
  WHERE event_type = 'hub.dollar.v1.IndexUpdated' AND attribute_key = 'yield_accrued' AND block_timestamp >= TIMESTAMP '2025-03-01'
  UNION ALL
  SELECT block_timestamp, 'burn', replace(attribute_value, '"', '') FROM message_events
  WHERE event_type = 'hub.dollar.portal.v1.USDNTokenSent' AND attribute_key = 'amount' AND block_timestamp >= TIMESTAMP '2025-03-01'),
facts AS (
  SELECT CAST(block_timestamp AS DATE) AS date, kind,
         CASE WHEN v IS NOT NULL AND TRY_CAST(v AS DECIMAL(38, 6)) IS NULL THEN error('not a number')
              ELSE TRY_CAST(v AS DECIMAL(38, 6)) END AS amount
  FROM raw),
daily AS (
  SELECT date, COALESCE(SUM(CASE WHEN kind = 'mint' THEN amount END), 0) AS minted,
         COALESCE(SUM(CASE WHEN kind = 'burn' THEN amount END), 0) AS burned,
         COALESCE(SUM(CASE WHEN kind = 'yield' THEN amount END), 0) AS yield
  FROM facts GROUP BY date)
SELECT date, CAST(minted AS DOUBLE) / 1e6 AS daily_minted, CAST(burned AS DOUBLE) / 1e6 AS daily_burned,
       CAST(yield AS DOUBLE) / 1e6 AS daily_yield, CAST(minted + yield - burned AS DOUBLE) / 1e6 AS daily_net_flow,
       CAST(SUM(minted + yield - burned) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS DOUBLE) / 1e6 AS total_circulating
FROM daily ORDER BY date
