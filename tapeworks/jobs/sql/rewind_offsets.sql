WITH dated AS (
    SELECT partition_no, seq, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM trades
), points AS (
    SELECT d.partition_no, d.day, min(t.seq) AS rewind_seq
    FROM (SELECT DISTINCT partition_no, day FROM dated) d
    JOIN dated t ON t.partition_no = d.partition_no AND t.day >= d.day
    GROUP BY ALL
)
SELECT p.*, count(*) AS replayed, count(*) FILTER (t.day < p.day) AS older
FROM points p
JOIN dated t ON t.partition_no = p.partition_no AND t.seq >= p.rewind_seq
GROUP BY ALL
