SELECT partition_no, seq, symbol, price, count(*) OVER recent AS window_trades,
       CAST(sum(quantity) OVER recent AS BIGINT) AS window_qty,
       sum(price * quantity) OVER recent / window_qty AS vwap
FROM fills
WINDOW recent AS (
    PARTITION BY symbol ORDER BY epoch_us(ts) RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW
)
