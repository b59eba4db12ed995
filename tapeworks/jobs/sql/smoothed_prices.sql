SELECT partition_no, seq, msg_key, price,
       list_reduce(prices, lambda mean, latest: 0.1 * latest + 0.9 * mean) AS smoothed_price
FROM (
    SELECT *, list(price) OVER (PARTITION BY msg_key ORDER BY seq, partition_no) AS prices
    FROM priced_trades
)
