SELECT msg_key, grid_ts, price, ts AS price_ts, ts + INTERVAL 1 HOUR <= grid_ts AS carried
FROM (
    SELECT *, time_bucket(INTERVAL 1 HOUR, ts) + to_hours(unnest(range(25))) AS grid_ts
    FROM priced_trades
)
WHERE ts <= grid_ts AND grid_ts < ts + INTERVAL 24 HOURS
QUALIFY row_number() OVER (
    PARTITION BY msg_key, grid_ts ORDER BY ts DESC, partition_no DESC, seq DESC
) = 1
