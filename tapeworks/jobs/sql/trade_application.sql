SELECT topic, partition_no, seq, ts, msg_key,
       if(topic LIKE '%.opportunities', '0000000003', '0000000001') || body_hex AS value_hex
FROM encoded_records
WHERE topic LIKE 'trades.stream.%'
