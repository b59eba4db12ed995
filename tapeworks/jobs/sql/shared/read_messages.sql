-- Every raw message with its fields, or with the reason why it can't be read.
SELECT m.source, m.partition_no, m.seq, m.ts, k.decoded AS msg_key, m.schema_id, m.value_hex,
       m.msg_value IS NULL AS deleted, r.* EXCLUDE (value_hex),
       CASE WHEN m.msg_value IS NULL THEN if(m.source = 'trades', 'null_value', NULL)
            WHEN m.schema_id IS NULL THEN 'bad_header'
            WHEN m.schema_id NOT IN (SELECT schema_id FROM writer_schemas) THEN 'unknown_schema'
            WHEN f.schema_id IS NULL THEN 'incompatible_schema'
            WHEN r.value_hex IS NULL THEN 'bad_body'
       END AS reason
FROM raw_messages m
LEFT JOIN schema_fits f ON f.schema_id = m.schema_id AND f.reader_id = m.reader_id
LEFT JOIN wire_records r ON r.value_hex = m.value_hex
LEFT JOIN utf8_texts k ON k.text_hex = hex(m.msg_key)
