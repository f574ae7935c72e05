-- Snapshot supply against the last running total of the daily series.
WITH facts AS (
  SELECT CAST(block_timestamp AS DATE) AS date, event_type,
         TRY_CAST(CASE WHEN json_valid(attribute_value) AND json_type(attribute_value, '$.amount') NOT IN ('OBJECT', 'ARRAY')
                       THEN json_extract_string(attribute_value, '$.amount') END AS DECIMAL(38, 6)) AS a
  FROM message_events
  WHERE event_type IN ('hub.fiattokenfactory.MsgMint', 'circle.fiattokenfactory.v1.MsgMint',
                       'hub.fiattokenfactory.MsgBurn', 'circle.fiattokenfactory.v1.MsgBurn')
    AND attribute_key = 'amount'),
snap AS (
  SELECT CAST((SUM(CASE WHEN event_type = 'hub.fiattokenfactory.MsgMint' THEN a END)
             + SUM(CASE WHEN event_type = 'circle.fiattokenfactory.v1.MsgMint' THEN a END))
            - (SUM(CASE WHEN event_type = 'hub.fiattokenfactory.MsgBurn' THEN a END)
             + SUM(CASE WHEN event_type = 'circle.fiattokenfactory.v1.MsgBurn' THEN a END)) AS DOUBLE) / 1e6 AS s
  FROM facts),
daily AS (
  SELECT date, COALESCE(SUM(CASE WHEN event_type LIKE '%MsgMint' THEN a END), 0)
             - COALESCE(SUM(CASE WHEN event_type LIKE '%MsgBurn' THEN a END), 0) AS net
  FROM facts GROUP BY date),
last AS (
  SELECT CAST(SUM(net) AS DOUBLE) / 1e6 AS d FROM daily)
SELECT snap.s AS snapshot_supply, last.d AS daily_supply, snap.s - last.d AS difference FROM snap, last
