-- Row count of each source table.
SELECT 'transactions' AS table_name, COUNT(*) AS row_count FROM transactions
UNION ALL
SELECT 'tx_messages' AS table_name, COUNT(*) AS row_count FROM tx_messages
UNION ALL
SELECT 'message_events' AS table_name, COUNT(*) AS row_count FROM message_events
UNION ALL
SELECT 'block_events' AS table_name, COUNT(*) AS row_count FROM block_events
UNION ALL
SELECT 'bridge_transfers' AS table_name, COUNT(*) AS row_count FROM bridge_transfers
UNION ALL
SELECT 'cctp_transactions' AS table_name, COUNT(*) AS row_count FROM cctp_transactions
UNION ALL
SELECT 'swaps' AS table_name, COUNT(*) AS row_count FROM swaps
UNION ALL
SELECT 'chain_transactions' AS table_name, COUNT(*) AS row_count FROM chain_transactions
