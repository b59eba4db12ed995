SELECT source, partition_no, seq, ts, reason, lower(value_hex) AS value_hex, count(*) AS copies
FROM read_messages
WHERE reason IS NOT NULL
GROUP BY ALL
