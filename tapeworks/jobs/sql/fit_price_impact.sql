WITH hours AS (
    SELECT symbol, sum(if(buy_sell = 'B', quantity, -quantity)) / sum(quantity) AS x,
           greatest(-0.1, least(0.1, ln(last(price ORDER BY ts, partition_no, seq)
                                        / first(price ORDER BY ts, partition_no, seq)))) AS y
    FROM fills
    WHERE buy_sell IS NOT NULL
    GROUP BY symbol, time_bucket(INTERVAL 1 HOUR, ts)
    HAVING count(*) >= 2
),
lines AS (
    SELECT symbol, count(*) AS observations, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept
    FROM hours
    GROUP BY symbol
    HAVING count(*) >= 10 AND count(DISTINCT x) >= 2
)
SELECT lines.*, sqrt(avg(pow(y - slope * x - intercept, 2))) AS rmse
FROM lines JOIN hours USING (symbol)
GROUP BY ALL
