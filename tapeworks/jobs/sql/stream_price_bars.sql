SELECT symbol, time_bucket(INTERVAL 5 MINUTES, ts) AS bar_start,
       first(price ORDER BY ts, partition_no, seq) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY ts, partition_no, seq) AS close_price,
       count(*) AS trades, CAST(sum(quantity) AS BIGINT) AS volume,
       sum(price * quantity) / sum(quantity) AS vwap
FROM fills
GROUP BY ALL
