SELECT msg_key, position_qty, last_trade_price AS position_price, market_price,
       position_qty * market_price AS market_value,
       if(isfinite(position_price), position_qty * (market_price - position_price), NULL)
           AS revaluation
FROM held_positions
LEFT JOIN (
    SELECT msg_key, last(price ORDER BY seq, partition_no) AS market_price
    FROM priced_trades
    GROUP BY msg_key
) USING (msg_key)
