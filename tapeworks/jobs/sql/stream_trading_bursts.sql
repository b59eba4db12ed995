WITH gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY msg_key ORDER BY ts) + INTERVAL 300 SECONDS AS opens
    FROM keyed_trades
)
SELECT msg_key, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS trades,
       count(*) FILTER (buy_sell = 'B') AS buys, CAST(sum(quantity) AS BIGINT) AS quantity
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY msg_key ORDER BY ts) AS burst FROM gaps)
GROUP BY msg_key, burst
