WITH arrivals AS (
    SELECT partition_no, seq, max(ts) OVER (PARTITION BY partition_no ORDER BY seq) AS arrival
    FROM trades
),
lags AS (
    SELECT commit_id, app_name, c.partition_no, committed_at, next_seq, count(seq) AS arrived,
           count(*) FILTER (seq >= next_seq) AS pending,
           max(epoch_us(committed_at) - epoch_us(arrival)) FILTER (seq >= next_seq) AS lag_micros
    FROM offset_commits c
    LEFT JOIN arrivals a ON a.partition_no = c.partition_no AND arrival <= committed_at
    GROUP BY ALL
)
SELECT *, pending - lag(pending) OVER (PARTITION BY app_name, partition_no ORDER BY commit_id)
          AS pending_change
FROM lags
