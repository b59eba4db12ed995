SELECT day, buy_sell, topic, count(*) AS trades, count(DISTINCT symbol) AS symbols,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       buy_sell <> 'B' AND regexp_full_match(buy_sell, ' *[bB]([uU][yY])? *') AS likely_misrouted
FROM complete_trades
GROUP BY day, buy_sell, topic
