-- Every whole value, with a column for each field that some reader record has.
SELECT value_hex,
       max(decoded) FILTER (name = 'symbol') AS symbol,
       max(coalesce(number, whole)) FILTER (name IN ('price', 'tradePrice')) AS price,
       max(decoded) FILTER (name = 'buySell') AS buy_sell,
       TRY_CAST(max(whole) FILTER (name = 'quantity') AS INTEGER) AS quantity,
       max(coalesce(number, whole)) FILTER (name IN ('lastTradePrice', 'positionPrice'))
           AS last_trade_price,
       TRY_CAST(max(whole) FILTER (name IN ('position', 'positionQuantity')) AS INTEGER)
           AS position_qty,
       max(decoded) FILTER (name = 'lastTradeTime') AS last_trade_time
FROM wire_fields LEFT JOIN utf8_texts ON text = text_hex
GROUP BY value_hex
