SELECT partition_no, min(seq) AS seq, ts, msg_key, symbol, price, buy_sell, quantity
FROM trades
GROUP BY ALL
