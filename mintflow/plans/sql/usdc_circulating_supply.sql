-- All-time USDC snapshot: four era sums, no zero-filling, stamped with the run clock
-- (08:00 on the last day with foreign-chain blocks).
WITH s AS (
  SELECT SUM(CASE WHEN event_type = 'hub.fiattokenfactory.MsgMint' THEN a END) AS m0,
         SUM(CASE WHEN event_type = 'circle.fiattokenfactory.v1.MsgMint' THEN a END) AS m1,
         SUM(CASE WHEN event_type = 'hub.fiattokenfactory.MsgBurn' THEN a END) AS b0,
         SUM(CASE WHEN event_type = 'circle.fiattokenfactory.v1.MsgBurn' THEN a END) AS b1
  FROM (SELECT event_type,
               TRY_CAST(CASE WHEN json_valid(attribute_value) AND json_type(attribute_value, '$.amount') NOT IN ('OBJECT', 'ARRAY')
                             THEN json_extract_string(attribute_value, '$.amount') END AS DECIMAL(38, 6)) AS a
        FROM message_events
        WHERE event_type IN ('hub.fiattokenfactory.MsgMint', 'circle.fiattokenfactory.v1.MsgMint',
                             'hub.fiattokenfactory.MsgBurn', 'circle.fiattokenfactory.v1.MsgBurn')
          AND attribute_key = 'amount'))
SELECT (SELECT CAST(MAX(block_date) AS TIMESTAMP) + INTERVAL 8 HOUR FROM chain_transactions) AS updated_at, CAST(m0 + m1 AS DOUBLE) / 1e6 AS total_minted,
       CAST(b0 + b1 AS DOUBLE) / 1e6 AS total_burned, CAST((m0 + m1) - (b0 + b1) AS DOUBLE) / 1e6 AS circulating_supply
FROM s
