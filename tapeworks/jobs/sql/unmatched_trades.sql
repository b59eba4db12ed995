SELECT t.partition_no, t.seq, t.ts, t.msg_key, t.symbol,
       CASE WHEN t.msg_key IS NULL THEN 'no_key'
            WHEN t.msg_key NOT IN (SELECT msg_key FROM position_versions) THEN 'unknown_key'
            WHEN p.seq IS NULL THEN 'not_yet'
            ELSE 'deleted'
       END AS reason
FROM complete_trades t
LEFT JOIN position_versions p
  ON p.msg_key = t.msg_key AND p.valid_from <= t.ts AND t.ts < coalesce(p.valid_to, 'infinity')
WHERE p.deleted IS NOT false
