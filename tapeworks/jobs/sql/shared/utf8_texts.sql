-- The text of every key and Avro string, by its hex. Each malformed stretch becomes U+FFFD.
SELECT text AS text_hex, coalesce(array_to_string([
    coalesce(try(decode(unhex(piece))), chr(65533))
    FOR piece IN regexp_extract_all(text,
        '(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}'
        || '|(?:E0[AB].|E[1-9A-CEF][89AB].|ED[89].)(?:[89AB].)?|(?:C[2-9A-F]|D.)[89AB].|..')
], ''), '') AS decoded
FROM (SELECT text FROM wire_fields UNION SELECT hex(msg_key) FROM raw_messages)
WHERE text IS NOT NULL
