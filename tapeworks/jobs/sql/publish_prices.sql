SELECT t.msg_key, partition_no, seq, symbol, price, '0000000004' || body_hex AS value_hex
FROM read_trades t JOIN encoded_records e USING (partition_no, seq)
WHERE e.topic = 'prices' AND t.msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.msg_key ORDER BY seq DESC, partition_no DESC) = 1
