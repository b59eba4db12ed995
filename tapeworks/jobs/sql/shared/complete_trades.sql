-- Trades with all four fields.
SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       if(buy_sell = 'B', 'trades.stream.buy', 'trades.stream.sell') AS topic
FROM trades
WHERE symbol IS NOT NULL AND price IS NOT NULL AND buy_sell IS NOT NULL AND quantity IS NOT NULL
