SELECT topic, day, count(*) AS records, count(DISTINCT msg_key) AS distinct_keys,
       CAST(sum(units) AS BIGINT) AS units
FROM (
    SELECT topic, day, msg_key, quantity AS units FROM complete_trades
    UNION ALL
    SELECT 'prices', day, msg_key, 0 FROM keyed_trades
    UNION ALL
    SELECT 'trades.stream.opportunities', day, msg_key, coalesce(position_qty, 0)
    FROM timely_matches
)
GROUP BY topic, day
