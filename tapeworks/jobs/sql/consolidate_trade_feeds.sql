WITH kept AS (
    SELECT feed_no, partition_no, min(seq) AS seq, ts, msg_key, symbol, price, buy_sell, quantity
    FROM (
        SELECT 1 AS feed_no, * FROM complete_trades
        UNION ALL BY NAME
        SELECT 2 AS feed_no, * FROM read_trades
    )
    GROUP BY ALL
),
taped AS (
    SELECT *, row_number() OVER tape AS tape_no,
           if(feed_no = 1,
              last_value(if(feed_no = 2, {'price': price, 'ts': ts}, NULL) IGNORE NULLS) OVER tape,
              last_value(if(feed_no = 1, {'price': price, 'ts': ts}, NULL) IGNORE NULLS) OVER tape
           ) AS other
    FROM kept
    WINDOW tape AS (PARTITION BY symbol ORDER BY ts, feed_no, partition_no, seq)
)
SELECT * EXCLUDE (other), other.price AS other_price, other.ts AS other_ts FROM taped
