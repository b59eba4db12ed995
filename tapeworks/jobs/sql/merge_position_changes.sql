WITH base AS (
    SELECT *
    FROM positions
    WHERE ts < TIMESTAMPTZ '2025-03-27 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY seq DESC, partition_no DESC) = 1
        AND NOT deleted
)
SELECT msg_key,
       CASE WHEN b.seq IS NULL THEN if(a.seq IS NULL, 'absent', 'inserted')
            WHEN a.seq IS NULL THEN 'deleted'
            ELSE if((a.partition_no, a.seq) = (b.partition_no, b.seq), 'kept', 'updated')
       END AS outcome,
       b.position_qty AS old_qty, a.symbol, a.last_trade_price, a.position_qty, a.last_trade_time
FROM (SELECT DISTINCT msg_key FROM positions WHERE msg_key IS NOT NULL)
LEFT JOIN base b USING (msg_key)
LEFT JOIN held_positions a USING (msg_key)
