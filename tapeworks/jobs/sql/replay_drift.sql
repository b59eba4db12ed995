WITH compared AS (
    SELECT t.day, p.seq IS NOT NULL AS past, f.seq IS NOT NULL AS final,
           p.last_trade_price IS NOT DISTINCT FROM f.last_trade_price
               AND p.position_qty IS NOT DISTINCT FROM f.position_qty AS equal
    FROM keyed_trades t
    LEFT JOIN timely_matches p ON p.partition_no = t.partition_no AND p.seq = t.seq
    LEFT JOIN held_positions f ON f.msg_key = t.msg_key
)
SELECT day, count(*) AS trades,
       count(*) FILTER (past AND final AND equal) AS unchanged,
       count(*) FILTER (past AND final AND NOT equal) AS changed,
       count(*) FILTER (past AND NOT final) AS lost,
       count(*) FILTER (final AND NOT past) AS gained,
       count(*) FILTER (NOT past AND NOT final) AS never_matched
FROM compared
GROUP BY day
