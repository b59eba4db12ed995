WITH changes AS (
    SELECT *, CAST(valid_from AT TIME ZONE 'UTC' AS DATE) AS day,
           CAST(valid_to AT TIME ZONE 'UTC' AS DATE) AS end_day,
           NOT lag(deleted, 1, true) OVER (PARTITION BY msg_key ORDER BY seq, partition_no) AS held
    FROM position_versions
), days AS (
    SELECT day,
           count(*) FILTER (NOT deleted AND NOT held) AS inserts,
           count(*) FILTER (NOT deleted AND held) AS overwrites,
           count(*) FILTER (deleted AND held) AS deletes
    FROM changes
    GROUP BY day
)
SELECT d.*, count(c.msg_key) AS live_keys,
       CAST(sum(strlen(concat(c.msg_key, c.symbol, c.last_trade_time))) + 12 * count(c.msg_key)
            AS BIGINT) AS live_bytes
FROM days d
LEFT JOIN changes c ON NOT c.deleted AND c.day <= d.day AND d.day < coalesce(c.end_day, 'infinity')
GROUP BY ALL
