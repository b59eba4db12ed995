WITH quotes AS (
    SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, isfinite(price) AND price > 0 AS usable
    FROM trades
    WHERE symbol IS NOT NULL AND price IS NOT NULL
),
medians AS (
    SELECT symbol, day, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM quotes
    WHERE usable
    GROUP BY symbol, day
)
SELECT partition_no, seq, symbol, price, median_price,
       CASE WHEN NOT usable THEN 'unusable'
            WHEN price > 2 * median_price THEN 'high'
            WHEN price < median_price / 2 THEN 'low'
       END AS reason
FROM quotes LEFT JOIN medians USING (symbol, day)
WHERE reason IS NOT NULL
