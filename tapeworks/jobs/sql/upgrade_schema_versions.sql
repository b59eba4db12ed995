WITH bodies AS (
    SELECT DISTINCT if(topic = 'upgraded positions', 2, 1) AS reader_id, partition_no, seq, body_hex
    FROM encoded_records
    WHERE topic IN ('trades.stream.buy', 'trades.stream.sell', 'upgraded positions')
)
SELECT topic, partition_no, seq, ts, lower(hex(msg_key)) AS key_hex,
       printf('%010x', reader_id) || body_hex AS value_hex
FROM raw_messages LEFT JOIN bodies USING (reader_id, partition_no, seq)
WHERE body_hex IS NOT NULL OR (source = 'positions' AND msg_value IS NULL)
