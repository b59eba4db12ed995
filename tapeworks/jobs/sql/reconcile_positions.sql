WITH steps AS (
    SELECT partition_no, seq, msg_key, lag(valid_from) OVER of_key AS from_ts, valid_from AS to_ts,
           CAST(position_qty AS BIGINT) - lag(position_qty) OVER of_key AS position_change
    FROM position_versions
    WINDOW of_key AS (PARTITION BY msg_key ORDER BY seq, partition_no)
    QUALIFY NOT deleted AND NOT lag(deleted) OVER of_key
)
SELECT s.*, count(t.seq) AS trades,
       CAST(coalesce(sum(CAST(quantity AS BIGINT) * if(buy_sell = 'B', 1, -1)), 0) AS BIGINT)
           AS traded_qty,
       position_change - traded_qty AS break_qty
FROM steps s
LEFT JOIN keyed_trades t ON t.msg_key = s.msg_key AND t.ts > from_ts AND t.ts <= to_ts
GROUP BY s.partition_no, s.seq, s.msg_key, from_ts, to_ts, position_change
HAVING position_change <> traded_qty
