SELECT partition_no, seq, ts, msg_key,
       CASE WHEN reason IS NOT NULL THEN 'quarantined'
            WHEN count(reason) OVER (PARTITION BY partition_no ORDER BY seq) > 0 THEN 'resumed'
            ELSE 'delivered'
       END AS outcome,
       reason
FROM read_messages
WHERE source = 'trades'
