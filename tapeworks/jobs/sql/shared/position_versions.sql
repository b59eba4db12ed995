-- Keyed position records with the span in which each is in force.
SELECT *, lead(valid_from) OVER (PARTITION BY msg_key ORDER BY seq, partition_no) AS valid_to
FROM (
    SELECT *, max(ts) OVER (PARTITION BY msg_key ORDER BY seq, partition_no) AS valid_from
    FROM positions
    WHERE msg_key IS NOT NULL
)
