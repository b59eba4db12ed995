WITH arrivals AS (
    SELECT *, time_bucket(
        INTERVAL 30 SECONDS, max(ts) OVER (PARTITION BY msg_key ORDER BY seq, partition_no)
    ) AS interval_start
    FROM keyed_trades
),
closes AS (
    SELECT msg_key, interval_start, partition_no, seq, symbol, price
    FROM arrivals
    QUALIFY row_number() OVER (
        PARTITION BY msg_key, interval_start ORDER BY seq DESC, partition_no DESC
    ) = 1
)
SELECT *
FROM closes
WINDOW of_key AS (PARTITION BY msg_key ORDER BY interval_start)
QUALIFY symbol IS DISTINCT FROM lag(symbol) OVER of_key OR price <> lag(price) OVER of_key
