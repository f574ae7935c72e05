-- Transactions per block, one-day lookback from the run clock (08:00 on the last day with blocks);
-- a date counts when its midnight is at or after the clock minus one day.
WITH clock AS (SELECT CAST(MAX(block_date) AS TIMESTAMP) + INTERVAL 8 HOUR AS t FROM chain_transactions)
SELECT block_number, block_date, COUNT(*) AS total_tx_per_block
FROM chain_transactions, clock WHERE CAST(block_date AS TIMESTAMP) >= clock.t - INTERVAL 1 DAY
GROUP BY block_number, block_date
