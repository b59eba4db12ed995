WITH records AS (
    SELECT 'trades' AS source, ts, ['symbol', 'price', 'buy_sell', 'quantity'] AS names,
           [symbol IS NULL, price IS NULL, buy_sell IS NULL, quantity IS NULL] AS gaps
    FROM trades
    UNION ALL
    SELECT 'positions', ts, ['symbol', 'last_trade_price', 'position_qty', 'last_trade_time'],
           [symbol IS NULL, last_trade_price IS NULL, position_qty IS NULL, last_trade_time IS NULL]
    FROM positions
    WHERE NOT deleted
)
SELECT source, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, field_name, count(*) AS checked,
       count(*) FILTER (gap) AS missing,
       count(*) FILTER (gap AND list_sum(CAST(gaps AS INTEGER[])) = 1) AS missing_alone
FROM (SELECT *, unnest(names) AS field_name, unnest(gaps) AS gap FROM records)
GROUP BY ALL
