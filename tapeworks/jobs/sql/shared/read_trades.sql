-- The readable trade messages.
SELECT partition_no, seq, ts, msg_key, schema_id, symbol, price, buy_sell, quantity,
       if(buy_sell = 'B', 'trades.stream.buy', 'trades.stream.sell') AS topic
FROM read_messages
WHERE source = 'trades' AND reason IS NULL
