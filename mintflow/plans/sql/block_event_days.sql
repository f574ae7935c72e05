-- Distinct UTC days with a block event from the start.
SELECT DISTINCT CAST(block_timestamp AS DATE) AS date FROM block_events WHERE block_timestamp >= TIMESTAMP '2023-11-17'
