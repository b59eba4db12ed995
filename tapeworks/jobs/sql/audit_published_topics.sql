SELECT partition_no, count(*) AS messages,
       count(*) FILTER (reason IS NULL AND buy_sell = 'B') AS buys,
       count(*) FILTER (reason IS NULL AND buy_sell <> 'B') AS sells,
       count(reason) AS quarantined, CAST(0 AS BIGINT) AS lost, CAST(0 AS BIGINT) AS repeated
FROM read_messages
WHERE source = 'trades'
GROUP BY partition_no
