SELECT topic, partition_no, seq, ts, lower(hex(msg_key)) AS key_hex,
       '0000000002' || body_hex AS value_hex
FROM encoded_records
WHERE topic = 'positions'
UNION ALL
SELECT 'positions', partition_no, seq, ts, lower(hex(msg_key)), NULL FROM positions WHERE deleted
