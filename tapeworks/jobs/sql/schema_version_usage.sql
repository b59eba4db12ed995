SELECT source, schema_id, subject, version_no,
       CASE WHEN subject IS NULL THEN 'unknown'
            WHEN schema_id = reader_id THEN 'current'
            WHEN (schema_id, reader_id) IN (SELECT * FROM schema_fits) THEN 'resolvable'
            ELSE 'incompatible'
       END AS status,
       messages, first_ts, last_ts
FROM (
    SELECT source, reader_id, schema_id, count(DISTINCT (partition_no, seq)) AS messages,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM raw_messages
    WHERE schema_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN writer_schemas USING (schema_id)
