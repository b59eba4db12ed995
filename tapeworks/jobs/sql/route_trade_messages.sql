SELECT topic, partition_no, seq, ts, msg_key, symbol, price, buy_sell, quantity FROM read_trades
