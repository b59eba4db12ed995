SELECT symbol, price, ts, partition_no, seq, msg_key AS original_key
FROM complete_trades
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, partition_no DESC, seq DESC) = 1
