-- Recipients of portal receipts, quotes removed.
SELECT CAST(block_timestamp AS DATE) AS activity_date, replace(attribute_value, '"', '') AS user_address
FROM block_events WHERE event_type = 'hub.dollar.portal.v1.MTokenReceived' AND attribute_key = 'recipient'
  AND block_timestamp >= TIMESTAMP '2025-03-01'
