-- The CRC-64-AVRO of each schema's canonical form, bit by bit, as little-endian hex.
WITH forms AS (
    SELECT schema_id, schema_json ->> 'name' AS record_name,
           hex(CAST(json_object(
               'name', concat_ws('.', schema_json ->> 'namespace', record_name),
               'type', 'record',
               'fields', list(json_object('name', field_name, 'type', declared) ORDER BY place)
           ) AS VARCHAR)) AS form
    FROM writer_schemas JOIN schema_fields USING (schema_id)
    GROUP BY schema_id, schema_json
),
sums AS (
    SELECT *, lpad(hex(list_reduce(
        [CAST('0x' || form[i // 8 * 2 + 1:i // 8 * 2 + 2] AS UBIGINT) >> CAST(i % 8 AS UBIGINT)
         FOR i IN range(4 * length(form))],
        lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * CAST('0xC15D213AA4D7A795' AS UBIGINT)),
        CAST('0xC15D213AA4D7A795' AS UBIGINT)
    )), 16, '0') AS crc
    FROM forms
)
SELECT schema_id, record_name,
       array_to_string(list_reverse(regexp_extract_all(crc, '..')), '') AS fingerprint
FROM sums
