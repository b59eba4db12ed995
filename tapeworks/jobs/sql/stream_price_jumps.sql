SELECT partition_no, seq, ts, msg_key,
       lag(price) OVER (PARTITION BY msg_key ORDER BY seq, partition_no) AS previous_price, price,
       CASE WHEN price > CAST(1.05 AS DOUBLE) * previous_price THEN 'up'
            WHEN price < CAST(0.95 AS DOUBLE) * previous_price THEN 'down'
       END AS direction
FROM priced_trades
QUALIFY direction IS NOT NULL
