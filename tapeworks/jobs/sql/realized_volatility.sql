WITH closes AS (
    SELECT symbol, day, time_bucket(INTERVAL 5 MINUTES, ts) AS bar,
           last(price ORDER BY ts, partition_no, seq) AS price
    FROM fills
    GROUP BY ALL
)
SELECT symbol, day, count(*) AS return_count, sqrt(sum(change * change)) AS volatility,
       max(abs(change)) AS largest_move
FROM (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol, day ORDER BY bar)) AS change
    FROM closes
)
WHERE change IS NOT NULL
GROUP BY symbol, day
