WITH closes AS (
    SELECT msg_key, day, last(price ORDER BY ts, partition_no, seq) AS mark
    FROM priced_trades
    GROUP BY ALL
),
valued AS (
    SELECT p.day, position_qty, abs(CAST(position_qty AS BIGINT)) * mark AS worth
    FROM midnight_positions p ASOF LEFT JOIN closes c ON c.msg_key = p.msg_key AND p.day >= c.day
    WHERE position_qty <> 0
)
SELECT day,
       count(*) FILTER (position_qty > 0) AS long_keys,
       count(*) FILTER (position_qty < 0) AS short_keys,
       count(position_qty) - count(worth) AS unpriced_keys,
       coalesce(sum(worth) FILTER (position_qty > 0), 0) AS long_value,
       coalesce(sum(worth) FILTER (position_qty < 0), 0) AS short_value
FROM (SELECT DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM typed_logs)
LEFT JOIN valued USING (day)
GROUP BY day
