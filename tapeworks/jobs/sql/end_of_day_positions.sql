SELECT day, msg_key, symbol, last_trade_price, position_qty, (
    SELECT count(*) FROM position_versions v
    WHERE v.msg_key = m.msg_key AND CAST(v.valid_from AT TIME ZONE 'UTC' AS DATE) = m.day
) AS updates
FROM midnight_positions m
WHERE day IN (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) FROM positions)
