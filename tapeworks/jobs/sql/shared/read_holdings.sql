-- The positions held at the end of the raw changelog.
SELECT msg_key, partition_no, seq, ts, symbol, last_trade_price, position_qty, last_trade_time
FROM read_positions
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY seq DESC, partition_no DESC) = 1
    AND NOT deleted
