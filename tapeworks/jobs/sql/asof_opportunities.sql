SELECT partition_no, seq, ts, msg_key, symbol, last_trade_price AS position_price,
       price AS trade_price, buy_sell, position_qty AS position_quantity
FROM timely_matches
