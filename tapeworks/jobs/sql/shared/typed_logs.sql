-- What both typed logs have in common.
SELECT 'trades' AS source, partition_no, seq, ts, msg_key, symbol FROM trades
UNION ALL
SELECT 'positions', partition_no, seq, ts, msg_key, symbol FROM positions
