-- (tx_id, block_height) pairs with two or more rows, NULLs grouped together.
SELECT tx_id, block_height, COUNT(*) AS n FROM transactions GROUP BY tx_id, block_height HAVING COUNT(*) > 1
