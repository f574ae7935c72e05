-- USDN minted through the portal from the USDN volume start; strict, no success check.
SELECT CAST(block_timestamp AS DATE) AS date,
       CAST(SUM(CASE WHEN v IS NOT NULL AND TRY_CAST(v AS DECIMAL(38, 6)) IS NULL THEN error('not a number')
                     ELSE TRY_CAST(v AS DECIMAL(38, 6)) END) AS DOUBLE) / 1e6 AS volume
FROM (SELECT block_timestamp, replace(attribute_value, '"', '') AS v FROM block_events
      WHERE event_type = 'hub.dollar.portal.v1.MTokenReceived' AND attribute_key = 'amount'
        AND block_timestamp >= TIMESTAMP '2025-03-05')
GROUP BY 1
