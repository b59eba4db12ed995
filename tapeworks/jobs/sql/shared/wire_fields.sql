-- Every whole value in the raw logs and the archive, read one field after another from its hex.
WITH RECURSIVE reading AS (
    SELECT *, 0 AS done,
           CAST([] AS STRUCT(name VARCHAR, text VARCHAR, whole BIGINT, number DOUBLE)[]) AS fields
    FROM (
        SELECT value_hex, schema_id, value_hex[11:] AS rest FROM raw_messages
        UNION
        SELECT hex(payload), schema_id, hex(payload)[21:]
        FROM record_archive JOIN schema_fingerprints ON hex(payload)[:20] = 'C301' || fingerprint
    )
    UNION ALL
    SELECT value_hex, schema_id, body[width + 1:], done + 1, list_append(fields, {
        'name': field_name,
        'text': if(kind = 'string', body[length(varint) + 1:width], NULL),
        'whole': CASE WHEN kind IN ('int', 'long') THEN whole WHEN kind = 'boolean' THEN zigzag END,
        'number': CASE kind WHEN 'double' THEN CAST(CAST(unhex(reversed) AS BIT) AS DOUBLE)
                            WHEN 'float' THEN CAST(CAST(unhex(reversed) AS BIT) AS FLOAT) END
    })
    FROM (
        SELECT r.*, f.field_name,
               if(len(types) = 1, types[1], types[list_position(['00', '02'], rest[:2])]) AS kind,
               if(len(types) = 1, rest, rest[3:]) AS body
        FROM reading r JOIN schema_fields f ON f.schema_id = r.schema_id AND f.place = r.done + 1
    ),
    LATERAL (SELECT nullif(regexp_extract(body, '^([89A-F].){0,9}[0-7].'), '') AS varint),
    LATERAL (
        SELECT list_sum([CAST(CAST('0x' || byte AS INTEGER) & 127 AS HUGEINT) << 7 * (i - 1)
                         FOR byte, i IN regexp_extract_all(varint, '..')]) AS zigzag
    ),
    LATERAL (SELECT TRY_CAST(xor(zigzag >> 1, -(zigzag & 1)) AS BIGINT) AS whole),
    LATERAL (
        SELECT CASE WHEN kind IN ('int', 'long') THEN length(varint)
                    WHEN kind IN ('string', 'bytes') AND whole BETWEEN 0 AND length(body)
                        THEN length(varint) + 2 * whole
                    WHEN kind = 'boolean' AND body[:2] IN ('00', '01') THEN 2
                    ELSE MAP {'null': 0, 'float': 8, 'double': 16}[kind]
               END AS width
    ),
    LATERAL (
        SELECT array_to_string(list_reverse(regexp_extract_all(body[:width], '..')), '') AS reversed
    )
    WHERE width <= length(body)
)
SELECT value_hex, schema_id, unnest(fields, recursive := true)
FROM reading
WHERE done = (SELECT count(*) FROM schema_fields f WHERE f.schema_id = reading.schema_id)
