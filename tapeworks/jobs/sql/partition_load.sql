WITH loads AS (
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, partition_no, msg_key, count(*) AS n
    FROM trades
    GROUP BY ALL
)
SELECT day, partition_no, CAST(sum(n) AS BIGINT) AS records,
       coalesce(max(n) FILTER (msg_key IS NULL), 0) AS keyless,
       count(msg_key) AS distinct_keys,
       first(msg_key ORDER BY n DESC, msg_key) FILTER (msg_key IS NOT NULL) AS top_key,
       coalesce(max(n) FILTER (msg_key IS NOT NULL), 0) AS top_key_records,
       sum(n) / sum(sum(n)) OVER (PARTITION BY day) AS day_share
FROM loads
GROUP BY day, partition_no
