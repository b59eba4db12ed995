SELECT symbol, day,
       count(*) FILTER (buy_sell = 'B') AS buy_trades,
       count(*) FILTER (buy_sell <> 'B') AS sell_trades,
       CAST(sum(if(buy_sell = 'B', quantity, 0)) AS BIGINT) AS buy_qty,
       CAST(sum(if(buy_sell = 'B', 0, quantity)) AS BIGINT) AS sell_qty,
       sum(if(buy_sell = 'B', price * quantity, 0)) AS buy_value,
       sum(if(buy_sell = 'B', 0, price * quantity)) AS sell_value,
       buy_qty - sell_qty AS net_qty
FROM fills
WHERE buy_sell IS NOT NULL
GROUP BY symbol, day
