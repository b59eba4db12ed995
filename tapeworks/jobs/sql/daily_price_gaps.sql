SELECT msg_key, day, if(buy_sell = 'B', 'buy', 'sell') AS side, count(*) AS opportunities,
       count(*) FILTER (price > last_trade_price) AS above,
       count(*) FILTER (price < last_trade_price) AS below,
       avg(abs(price - last_trade_price) / last_trade_price) AS mean_gap,
       max(abs(price - last_trade_price) / last_trade_price) AS max_gap
FROM timely_matches
WHERE isfinite(price) AND price > 0 AND isfinite(last_trade_price) AND last_trade_price > 0
GROUP BY ALL
