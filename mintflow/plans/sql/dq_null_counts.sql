-- Null rows per column of every source table.
SELECT 'transactions' AS table_name, 'tx_id' AS column_name, COUNT(*) - COUNT(tx_id) AS null_rows, COUNT(*) AS total_rows FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'block_height' AS column_name, COUNT(*) - COUNT(block_height) AS null_rows, COUNT(*) AS total_rows FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'block_timestamp' AS column_name, COUNT(*) - COUNT(block_timestamp) AS null_rows, COUNT(*) AS total_rows FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'tx_code' AS column_name, COUNT(*) - COUNT(tx_code) AS null_rows, COUNT(*) AS total_rows FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'codespace' AS column_name, COUNT(*) - COUNT(codespace) AS null_rows, COUNT(*) AS total_rows FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'gas_used' AS column_name, COUNT(*) - COUNT(gas_used) AS null_rows, COUNT(*) AS total_rows FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'memo' AS column_name, COUNT(*) - COUNT(memo) AS null_rows, COUNT(*) AS total_rows FROM transactions
UNION ALL
SELECT 'tx_messages' AS table_name, 'tx_id' AS column_name, COUNT(*) - COUNT(tx_id) AS null_rows, COUNT(*) AS total_rows FROM tx_messages
UNION ALL
SELECT 'tx_messages' AS table_name, 'block_height' AS column_name, COUNT(*) - COUNT(block_height) AS null_rows, COUNT(*) AS total_rows FROM tx_messages
UNION ALL
SELECT 'tx_messages' AS table_name, 'block_timestamp' AS column_name, COUNT(*) - COUNT(block_timestamp) AS null_rows, COUNT(*) AS total_rows FROM tx_messages
UNION ALL
SELECT 'tx_messages' AS table_name, 'msg_index' AS column_name, COUNT(*) - COUNT(msg_index) AS null_rows, COUNT(*) AS total_rows FROM tx_messages
UNION ALL
SELECT 'tx_messages' AS table_name, 'message_type' AS column_name, COUNT(*) - COUNT(message_type) AS null_rows, COUNT(*) AS total_rows FROM tx_messages
UNION ALL
SELECT 'tx_messages' AS table_name, 'signer' AS column_name, COUNT(*) - COUNT(signer) AS null_rows, COUNT(*) AS total_rows FROM tx_messages
UNION ALL
SELECT 'tx_messages' AS table_name, 'message' AS column_name, COUNT(*) - COUNT(message) AS null_rows, COUNT(*) AS total_rows FROM tx_messages
UNION ALL
SELECT 'message_events' AS table_name, 'tx_id' AS column_name, COUNT(*) - COUNT(tx_id) AS null_rows, COUNT(*) AS total_rows FROM message_events
UNION ALL
SELECT 'message_events' AS table_name, 'block_height' AS column_name, COUNT(*) - COUNT(block_height) AS null_rows, COUNT(*) AS total_rows FROM message_events
UNION ALL
SELECT 'message_events' AS table_name, 'block_timestamp' AS column_name, COUNT(*) - COUNT(block_timestamp) AS null_rows, COUNT(*) AS total_rows FROM message_events
UNION ALL
SELECT 'message_events' AS table_name, 'msg_index' AS column_name, COUNT(*) - COUNT(msg_index) AS null_rows, COUNT(*) AS total_rows FROM message_events
UNION ALL
SELECT 'message_events' AS table_name, 'event_index' AS column_name, COUNT(*) - COUNT(event_index) AS null_rows, COUNT(*) AS total_rows FROM message_events
UNION ALL
SELECT 'message_events' AS table_name, 'event_type' AS column_name, COUNT(*) - COUNT(event_type) AS null_rows, COUNT(*) AS total_rows FROM message_events
UNION ALL
SELECT 'message_events' AS table_name, 'attribute_key' AS column_name, COUNT(*) - COUNT(attribute_key) AS null_rows, COUNT(*) AS total_rows FROM message_events
UNION ALL
SELECT 'message_events' AS table_name, 'attribute_value' AS column_name, COUNT(*) - COUNT(attribute_value) AS null_rows, COUNT(*) AS total_rows FROM message_events
UNION ALL
SELECT 'block_events' AS table_name, 'block_height' AS column_name, COUNT(*) - COUNT(block_height) AS null_rows, COUNT(*) AS total_rows FROM block_events
UNION ALL
SELECT 'block_events' AS table_name, 'block_timestamp' AS column_name, COUNT(*) - COUNT(block_timestamp) AS null_rows, COUNT(*) AS total_rows FROM block_events
UNION ALL
SELECT 'block_events' AS table_name, 'event_index' AS column_name, COUNT(*) - COUNT(event_index) AS null_rows, COUNT(*) AS total_rows FROM block_events
UNION ALL
SELECT 'block_events' AS table_name, 'event_type' AS column_name, COUNT(*) - COUNT(event_type) AS null_rows, COUNT(*) AS total_rows FROM block_events
UNION ALL
SELECT 'block_events' AS table_name, 'attribute_key' AS column_name, COUNT(*) - COUNT(attribute_key) AS null_rows, COUNT(*) AS total_rows FROM block_events
UNION ALL
SELECT 'block_events' AS table_name, 'attribute_value' AS column_name, COUNT(*) - COUNT(attribute_value) AS null_rows, COUNT(*) AS total_rows FROM block_events
UNION ALL
SELECT 'bridge_transfers' AS table_name, 'tx_id' AS column_name, COUNT(*) - COUNT(tx_id) AS null_rows, COUNT(*) AS total_rows FROM bridge_transfers
UNION ALL
SELECT 'bridge_transfers' AS table_name, 'block_timestamp' AS column_name, COUNT(*) - COUNT(block_timestamp) AS null_rows, COUNT(*) AS total_rows FROM bridge_transfers
UNION ALL
SELECT 'bridge_transfers' AS table_name, 'protocol' AS column_name, COUNT(*) - COUNT(protocol) AS null_rows, COUNT(*) AS total_rows FROM bridge_transfers
UNION ALL
SELECT 'bridge_transfers' AS table_name, 'source_channel' AS column_name, COUNT(*) - COUNT(source_channel) AS null_rows, COUNT(*) AS total_rows FROM bridge_transfers
UNION ALL
SELECT 'bridge_transfers' AS table_name, 'token_denom' AS column_name, COUNT(*) - COUNT(token_denom) AS null_rows, COUNT(*) AS total_rows FROM bridge_transfers
UNION ALL
SELECT 'bridge_transfers' AS table_name, 'token_amount' AS column_name, COUNT(*) - COUNT(token_amount) AS null_rows, COUNT(*) AS total_rows FROM bridge_transfers
UNION ALL
SELECT 'bridge_transfers' AS table_name, 'sender' AS column_name, COUNT(*) - COUNT(sender) AS null_rows, COUNT(*) AS total_rows FROM bridge_transfers
UNION ALL
SELECT 'bridge_transfers' AS table_name, 'receiver' AS column_name, COUNT(*) - COUNT(receiver) AS null_rows, COUNT(*) AS total_rows FROM bridge_transfers
UNION ALL
SELECT 'cctp_transactions' AS table_name, 'tx_id' AS column_name, COUNT(*) - COUNT(tx_id) AS null_rows, COUNT(*) AS total_rows FROM cctp_transactions
UNION ALL
SELECT 'cctp_transactions' AS table_name, 'block_timestamp' AS column_name, COUNT(*) - COUNT(block_timestamp) AS null_rows, COUNT(*) AS total_rows FROM cctp_transactions
UNION ALL
SELECT 'cctp_transactions' AS table_name, 'nonce' AS column_name, COUNT(*) - COUNT(nonce) AS null_rows, COUNT(*) AS total_rows FROM cctp_transactions
UNION ALL
SELECT 'cctp_transactions' AS table_name, 'src_domain' AS column_name, COUNT(*) - COUNT(src_domain) AS null_rows, COUNT(*) AS total_rows FROM cctp_transactions
UNION ALL
SELECT 'cctp_transactions' AS table_name, 'dst_domain' AS column_name, COUNT(*) - COUNT(dst_domain) AS null_rows, COUNT(*) AS total_rows FROM cctp_transactions
UNION ALL
SELECT 'cctp_transactions' AS table_name, 'token_denom' AS column_name, COUNT(*) - COUNT(token_denom) AS null_rows, COUNT(*) AS total_rows FROM cctp_transactions
UNION ALL
SELECT 'cctp_transactions' AS table_name, 'token_amount' AS column_name, COUNT(*) - COUNT(token_amount) AS null_rows, COUNT(*) AS total_rows FROM cctp_transactions
UNION ALL
SELECT 'cctp_transactions' AS table_name, 'sender' AS column_name, COUNT(*) - COUNT(sender) AS null_rows, COUNT(*) AS total_rows FROM cctp_transactions
UNION ALL
SELECT 'cctp_transactions' AS table_name, 'receiver' AS column_name, COUNT(*) - COUNT(receiver) AS null_rows, COUNT(*) AS total_rows FROM cctp_transactions
UNION ALL
SELECT 'swaps' AS table_name, 'tx_id' AS column_name, COUNT(*) - COUNT(tx_id) AS null_rows, COUNT(*) AS total_rows FROM swaps
UNION ALL
SELECT 'swaps' AS table_name, 'block_timestamp' AS column_name, COUNT(*) - COUNT(block_timestamp) AS null_rows, COUNT(*) AS total_rows FROM swaps
UNION ALL
SELECT 'swaps' AS table_name, 'pool_id' AS column_name, COUNT(*) - COUNT(pool_id) AS null_rows, COUNT(*) AS total_rows FROM swaps
UNION ALL
SELECT 'swaps' AS table_name, 'sender' AS column_name, COUNT(*) - COUNT(sender) AS null_rows, COUNT(*) AS total_rows FROM swaps
UNION ALL
SELECT 'swaps' AS table_name, 'token_denom_in' AS column_name, COUNT(*) - COUNT(token_denom_in) AS null_rows, COUNT(*) AS total_rows FROM swaps
UNION ALL
SELECT 'swaps' AS table_name, 'token_denom_out' AS column_name, COUNT(*) - COUNT(token_denom_out) AS null_rows, COUNT(*) AS total_rows FROM swaps
UNION ALL
SELECT 'swaps' AS table_name, 'token_amount_in' AS column_name, COUNT(*) - COUNT(token_amount_in) AS null_rows, COUNT(*) AS total_rows FROM swaps
UNION ALL
SELECT 'swaps' AS table_name, 'token_amount_out' AS column_name, COUNT(*) - COUNT(token_amount_out) AS null_rows, COUNT(*) AS total_rows FROM swaps
UNION ALL
SELECT 'chain_transactions' AS table_name, 'hash' AS column_name, COUNT(*) - COUNT(hash) AS null_rows, COUNT(*) AS total_rows FROM chain_transactions
UNION ALL
SELECT 'chain_transactions' AS table_name, 'block_number' AS column_name, COUNT(*) - COUNT(block_number) AS null_rows, COUNT(*) AS total_rows FROM chain_transactions
UNION ALL
SELECT 'chain_transactions' AS table_name, 'block_time' AS column_name, COUNT(*) - COUNT(block_time) AS null_rows, COUNT(*) AS total_rows FROM chain_transactions
UNION ALL
SELECT 'chain_transactions' AS table_name, 'block_date' AS column_name, COUNT(*) - COUNT(block_date) AS null_rows, COUNT(*) AS total_rows FROM chain_transactions
UNION ALL
SELECT 'chain_transactions' AS table_name, 'gas_used' AS column_name, COUNT(*) - COUNT(gas_used) AS null_rows, COUNT(*) AS total_rows FROM chain_transactions
