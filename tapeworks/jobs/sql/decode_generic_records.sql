SELECT DISTINCT source, partition_no, seq, schema_id, name AS field_name, decoded AS text_value,
       whole AS long_value, number AS double_value
FROM raw_messages
JOIN wire_fields USING (value_hex, schema_id)
LEFT JOIN utf8_texts ON text = text_hex
