-- Stored table after a full run (seven days) on the morning before the run clock and an incremental
-- run (one day) at the run clock, over an unchanged source: every pair in either window, current counts.
WITH clock AS (SELECT CAST(MAX(block_date) AS TIMESTAMP) + INTERVAL 8 HOUR AS t FROM chain_transactions)
SELECT block_number, block_date, COUNT(*) AS total_tx_per_block
FROM chain_transactions, clock
WHERE CAST(block_date AS TIMESTAMP) >= clock.t - INTERVAL 1 DAY - INTERVAL 7 DAY
   OR CAST(block_date AS TIMESTAMP) >= clock.t - INTERVAL 1 DAY
GROUP BY block_number, block_date
