-- Of the positions held at some time in the hour from the trade on, the first.
SELECT t.partition_no, t.seq, t.ts, t.msg_key, t.symbol, p.last_trade_price AS position_price,
       t.price AS trade_price, t.buy_sell, p.position_qty AS position_quantity,
       greatest(epoch_us(p.valid_from) - epoch_us(t.ts), 0) AS waited_micros
FROM keyed_trades t
JOIN position_versions p
  ON p.msg_key = t.msg_key
 AND p.valid_from <= t.ts + INTERVAL 1 HOUR
 AND greatest(t.ts, p.valid_from) < coalesce(p.valid_to, 'infinity')
WHERE NOT p.deleted
QUALIFY row_number() OVER (PARTITION BY t.partition_no, t.seq ORDER BY p.valid_from) = 1
