WITH handled AS (
    SELECT *, greatest(ts, TIMESTAMPTZ '2025-03-18 12:00:00+00') AS seen_at
    FROM complete_trades t
    WHERE seq >= (
        SELECT min(seq) FROM trades
        WHERE partition_no = t.partition_no AND ts >= TIMESTAMPTZ '2025-03-18 12:00:00+00'
    )
)
SELECT t.partition_no, t.seq, t.msg_key, t.topic, p.seq IS NOT NULL AS matched,
       p.last_trade_price AS position_price, p.position_qty AS position_quantity
FROM handled t
LEFT JOIN position_versions p
  ON p.msg_key = t.msg_key AND NOT p.deleted
 AND p.valid_from <= seen_at AND seen_at < coalesce(p.valid_to, 'infinity')
