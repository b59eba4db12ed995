-- Trades with the live position that was in force at their own time.
SELECT t.*, p.last_trade_price, p.position_qty, p.valid_from
FROM keyed_trades t
JOIN position_versions p
  ON p.msg_key = t.msg_key AND p.valid_from <= t.ts AND t.ts < coalesce(p.valid_to, 'infinity')
WHERE NOT p.deleted
