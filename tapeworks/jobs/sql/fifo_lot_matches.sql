WITH spans AS (
    SELECT *, CAST(sum(quantity) OVER of_side AS BIGINT) AS high, high - quantity AS low
    FROM priced_trades
    WHERE quantity > 0
    WINDOW of_side AS (PARTITION BY msg_key, topic ORDER BY seq, partition_no)
)
SELECT b.msg_key, b.partition_no AS buy_partition_no, b.seq AS buy_seq,
       s.partition_no AS sell_partition_no, s.seq AS sell_seq,
       least(b.high, s.high) - greatest(b.low, s.low) AS matched_qty,
       (s.price - b.price) * matched_qty AS gain
FROM spans b JOIN spans s ON b.msg_key = s.msg_key AND b.low < s.high AND s.low < b.high
WHERE b.buy_sell = 'B' AND s.buy_sell <> 'B'
