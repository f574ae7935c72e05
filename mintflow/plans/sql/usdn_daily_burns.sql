-- Daily USDN burned from portal sends, strict amounts, from the USDN start.
SELECT CAST(block_timestamp AS DATE) AS date,
       CAST(SUM(CASE WHEN v IS NOT NULL AND TRY_CAST(v AS DECIMAL(38, 6)) IS NULL THEN error('not a number')
                     ELSE TRY_CAST(v AS DECIMAL(38, 6)) END) AS DOUBLE) / 1e6 AS usdn_burned
FROM (SELECT block_timestamp, replace(attribute_value, '"', '') AS v FROM message_events
      WHERE event_type = 'hub.dollar.portal.v1.USDNTokenSent' AND attribute_key = 'amount'
        AND block_timestamp >= TIMESTAMP '2025-03-01')
GROUP BY 1
