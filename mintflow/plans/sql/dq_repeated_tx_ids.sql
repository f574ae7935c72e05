-- Transaction ids with two or more rows.
SELECT tx_id, COUNT(*) AS n FROM transactions WHERE tx_id IS NOT NULL GROUP BY tx_id HAVING COUNT(*) > 1
