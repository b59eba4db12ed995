SELECT source, partition_no, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records,
       count(*) FILTER (behind > 0) AS late,
       count(*) FILTER (behind > 60000000) AS over_minute,
       count(*) FILTER (behind > 3600000000) AS over_hour,
       max(behind) AS max_late_micros
FROM (
    SELECT *, max(epoch_us(ts)) OVER (PARTITION BY source, partition_no ORDER BY seq)
              - epoch_us(ts) AS behind
    FROM typed_logs
)
GROUP BY ALL
