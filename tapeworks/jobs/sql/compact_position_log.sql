WITH marked AS (
    SELECT partition_no, seq, ts, msg_key, deleted, symbol, last_trade_price, position_qty,
           last_trade_time,
           bool_or(ts >= (SELECT max(ts) - INTERVAL 168 HOURS FROM positions))
               OVER (PARTITION BY msg_key ORDER BY seq, partition_no) AS in_tail
    FROM positions
    WHERE msg_key IS NOT NULL
)
SELECT * EXCLUDE (in_tail)
FROM marked
QUALIFY in_tail OR NOT deleted
    AND row_number() OVER (PARTITION BY msg_key, in_tail ORDER BY seq DESC, partition_no DESC) = 1
