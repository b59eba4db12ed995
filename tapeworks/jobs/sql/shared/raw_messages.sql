-- Both raw logs, with the signed schema id of each value that has a sound header.
SELECT *, hex(msg_value) AS value_hex,
       CASE WHEN octet_length(msg_value) >= 5 AND value_hex LIKE '00%'
            THEN CAST(CAST(CAST(msg_value[2:5] AS BIT) AS INTEGER) AS BIGINT)
       END AS schema_id
FROM (
    SELECT 'trades' AS source, 1 AS reader_id, * FROM trade_messages
    UNION ALL BY NAME
    SELECT 'positions' AS source, 2 AS reader_id, * FROM position_messages
)
