SELECT topic, partition_no, seq, ts, lower(hex(msg_key)) AS key_hex,
       '0000000001' || body_hex AS value_hex
FROM encoded_records
WHERE topic = 'trades'
