SELECT partition_no, seq, ts, msg_key, quantity, ts + INTERVAL 3600 SECONDS AS due_ts
FROM keyed_trades t
WHERE NOT EXISTS (
    SELECT 1 FROM positions p
    WHERE p.msg_key = t.msg_key AND epoch_us(p.ts) - epoch_us(t.ts) BETWEEN 0 AND 3600000000
)
