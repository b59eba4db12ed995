WITH t AS (
    SELECT *, max(ts) OVER (PARTITION BY partition_no ORDER BY seq) AS arrival FROM read_trades
),
p AS (
    SELECT *
    FROM (
        SELECT *, max(ts) OVER (PARTITION BY partition_no ORDER BY seq) AS arrival
        FROM read_positions
    )
    QUALIFY row_number() OVER (
        PARTITION BY msg_key, arrival ORDER BY seq DESC, partition_no DESC
    ) = 1
)
SELECT t.partition_no, t.seq, t.ts, t.msg_key, t.symbol, p.last_trade_price AS position_price,
       t.price AS trade_price, t.buy_sell, p.position_qty AS position_quantity,
       p.partition_no AS position_partition_no, p.seq AS position_seq, p.ts AS position_ts
FROM t ASOF JOIN p ON t.msg_key = p.msg_key AND t.arrival >= p.arrival
WHERE NOT p.deleted
