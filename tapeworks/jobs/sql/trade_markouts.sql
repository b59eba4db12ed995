SELECT partition_no, seq, symbol, if(buy_sell = 'B', 'buy', 'sell') AS side, price,
       (max({ts: ts, partition_no: partition_no, seq: seq, price: price}) OVER ahead).price
           AS later_price,
       if(buy_sell = 'B', later_price - price, price - later_price) AS markout
FROM fills
WHERE buy_sell IS NOT NULL
WINDOW ahead AS (
    PARTITION BY symbol ORDER BY epoch_us(ts) RANGE BETWEEN 1 FOLLOWING AND 300000000 FOLLOWING
)
