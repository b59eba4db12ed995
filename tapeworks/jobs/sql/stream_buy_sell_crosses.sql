SELECT msg_key, price, quantity, b.partition_no AS buy_partition_no, b.seq AS buy_seq,
       s.partition_no AS sell_partition_no, s.seq AS sell_seq,
       epoch_us(s.ts) - epoch_us(b.ts) AS gap_micros
FROM priced_trades b JOIN priced_trades s USING (msg_key, price, quantity)
WHERE quantity > 0 AND b.buy_sell = 'B' AND s.buy_sell <> 'B' AND abs(gap_micros) <= 2000000
