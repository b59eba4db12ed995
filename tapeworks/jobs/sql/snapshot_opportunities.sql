SELECT t.partition_no, t.seq, t.ts, msg_key, t.symbol, last_trade_price AS position_price,
       price AS trade_price, buy_sell, position_qty AS position_quantity
FROM keyed_trades t JOIN held_positions USING (msg_key)
