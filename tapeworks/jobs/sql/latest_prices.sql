SELECT msg_key, partition_no, seq, ts, symbol, price
FROM keyed_trades
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY seq DESC, partition_no DESC) = 1
