SELECT msg_key, partition_no, seq, ts, symbol, last_trade_price, position_qty, last_trade_time
FROM held_positions
