SELECT partition_no, stop_seq, max(reason) FILTER (seq = stop_seq) AS reason,
       count(DISTINCT seq) FILTER (stop_seq IS NULL OR seq < stop_seq) AS good_before,
       count(DISTINCT seq) FILTER (seq >= stop_seq) AS blocked
FROM (
    SELECT *, min(seq) FILTER (reason IS NOT NULL) OVER (PARTITION BY partition_no) AS stop_seq
    FROM read_messages
    WHERE source = 'trades'
)
GROUP BY partition_no, stop_seq
