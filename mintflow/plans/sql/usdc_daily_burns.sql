-- Daily USDC burned, both event names, lenient amounts, all history.
SELECT CAST(block_timestamp AS DATE) AS date,
       CAST(SUM(TRY_CAST(CASE WHEN json_valid(attribute_value) AND json_type(attribute_value, '$.amount') NOT IN ('OBJECT', 'ARRAY')
                              THEN json_extract_string(attribute_value, '$.amount') END AS DECIMAL(38, 6))) AS DOUBLE) / 1e6 AS usdc_burned
FROM message_events
WHERE event_type IN ('hub.fiattokenfactory.MsgBurn', 'circle.fiattokenfactory.v1.MsgBurn') AND attribute_key = 'amount'
GROUP BY 1
