-- The readable position messages and the tombstones.
SELECT partition_no, seq, ts, msg_key, deleted, symbol, last_trade_price, position_qty,
       last_trade_time
FROM read_messages
WHERE source = 'positions' AND reason IS NULL
