WITH readers AS (
    SELECT *, (
        SELECT arg_max(next_seq, commit_id) FROM offset_commits
        WHERE app_name = a.app_name AND partition_no = p.partition_no
    ) AS next_seq
    FROM (SELECT DISTINCT app_name FROM offset_commits) a,
         (SELECT DISTINCT partition_no FROM trades) p
)
SELECT r.*, count(seq) AS pending, count(DISTINCT msg_key) AS pending_keys,
       min(ts) AS oldest_pending_ts
FROM readers r LEFT JOIN trades t ON t.partition_no = r.partition_no AND seq >= next_seq
GROUP BY ALL
