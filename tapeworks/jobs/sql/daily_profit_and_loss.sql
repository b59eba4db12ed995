WITH used AS (
    SELECT *, first_value(price) OVER (
               PARTITION BY msg_key, day ORDER BY ts DESC, partition_no DESC, seq DESC
           ) AS close
    FROM priced_trades
    WHERE quantity > 0
),
traded AS (
    SELECT msg_key, day, close, sum(greatest(gain, 0)) AS profit, sum(greatest(-gain, 0)) AS loss
    FROM (SELECT *, if(buy_sell = 'B', 1, -1) * quantity * (close - price) AS gain FROM used)
    GROUP BY ALL
),
grid AS (
    SELECT day, CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC' AS day_start, msg_key
    FROM (SELECT DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM typed_logs),
         (SELECT msg_key FROM trades UNION SELECT msg_key FROM positions)
),
opened AS (
    SELECT g.day, g.msg_key, coalesce(if(p.deleted, 0, p.position_qty), 0) AS opening_qty,
           b.close AS previous_close, coalesce(t.close, b.close) AS close_price, t.profit, t.loss
    FROM grid g
    ASOF LEFT JOIN traded b ON b.msg_key = g.msg_key AND g.day > b.day
    LEFT JOIN traded t ON t.msg_key = g.msg_key AND t.day = g.day
    LEFT JOIN position_versions p ON p.msg_key = g.msg_key AND p.valid_from < day_start
        AND coalesce(p.valid_to, 'infinity') >= day_start
)
SELECT day, msg_key, opening_qty, previous_close, close_price,
       if(opening_qty = 0, 0, opening_qty * (close_price - previous_close)) AS holding_gain,
       coalesce(profit, 0) AS trading_profit, coalesce(loss, 0) AS trading_loss
FROM opened
WHERE opening_qty <> 0 OR profit IS NOT NULL
