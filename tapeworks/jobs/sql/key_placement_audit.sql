SELECT source, msg_key, count(*) AS records, count(DISTINCT partition_no) AS partition_count,
       count(DISTINCT symbol) AS symbol_count, count(*) FILTER (symbol <> msg_key) AS mismatched
FROM typed_logs
WHERE msg_key IS NOT NULL
GROUP BY source, msg_key
HAVING partition_count > 1 OR mismatched > 0
