SELECT partition_no, seq, ts, msg_key, symbol, price FROM keyed_trades
