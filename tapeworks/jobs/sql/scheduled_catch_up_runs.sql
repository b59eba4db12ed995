WITH timed AS (
    SELECT *, max(ts) OVER (PARTITION BY source, partition_no ORDER BY seq) AS arrival
    FROM read_messages
),
runs AS (
    SELECT *, CASE WHEN arrival < TIMESTAMPTZ '2025-03-11 12:00:00+00' THEN 1
                   WHEN arrival < TIMESTAMPTZ '2025-03-18 12:00:00+00' THEN 2
                   ELSE 3
              END AS run_no
    FROM timed
),
held AS (
    SELECT r.run_no, p.msg_key, p.position_qty
    FROM runs p JOIN (VALUES (1), (2), (3)) r(run_no) ON p.run_no <= r.run_no
    WHERE source = 'positions' AND reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY r.run_no, msg_key ORDER BY seq DESC, partition_no DESC
    ) = 1 AND NOT deleted
)
SELECT t.run_no, partition_no, max(seq) + 1 AS next_seq, count(reason) AS quarantined,
       count(*) FILTER (reason IS NULL AND buy_sell = 'B') AS buys,
       count(*) FILTER (reason IS NULL AND buy_sell <> 'B') AS sells,
       count(h.msg_key) AS opportunities,
       CAST(coalesce(sum(h.position_qty), 0) AS BIGINT) AS position_units
FROM runs t LEFT JOIN held h ON h.run_no = t.run_no AND h.msg_key = t.msg_key AND reason IS NULL
WHERE source = 'trades'
GROUP BY ALL
