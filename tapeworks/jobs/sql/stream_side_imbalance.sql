SELECT msg_key, window_start,
       CAST(sum(if(buy_sell = 'B', quantity, 0)) AS BIGINT) AS buy_qty,
       CAST(sum(if(buy_sell = 'B', 0, quantity)) AS BIGINT) AS sell_qty,
       (buy_qty - sell_qty) / (buy_qty + sell_qty) AS imbalance
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(unnest([0, 15, 30, 45]))
              AS window_start
    FROM keyed_trades
    WHERE quantity > 0
)
GROUP BY msg_key, window_start
