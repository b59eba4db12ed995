SELECT t.partition_no, t.seq, t.msg_key, t.symbol, last_trade_price AS position_price,
       price AS trade_price, buy_sell, position_qty AS position_quantity,
       t.msg_key IS DISTINCT FROM t.symbol AS key_differs
FROM complete_trades t JOIN held_positions p ON p.msg_key = t.symbol
