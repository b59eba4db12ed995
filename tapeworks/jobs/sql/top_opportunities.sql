WITH best AS (
    SELECT *, abs(price - last_trade_price) * abs(CAST(position_qty AS DOUBLE)) AS impact
    FROM timely_matches
    WHERE isfinite(price) AND price > 0 AND isfinite(last_trade_price) AND last_trade_price > 0
      AND position_qty IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY day, msg_key ORDER BY impact DESC, partition_no, seq
    ) = 1
)
SELECT day,
       CAST(row_number() OVER (PARTITION BY day ORDER BY impact DESC, partition_no, seq) AS INTEGER)
           AS place,
       msg_key, partition_no, seq, price AS trade_price, last_trade_price AS position_price,
       position_qty AS position_quantity, impact
FROM best
QUALIFY place <= 20
