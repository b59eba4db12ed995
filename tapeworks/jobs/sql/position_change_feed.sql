WITH pairs AS (
    SELECT *,
           lag(if(deleted, NULL, p)) OVER (PARTITION BY msg_key ORDER BY seq, partition_no) AS was
    FROM positions p
    WHERE msg_key IS NOT NULL
)
SELECT partition_no, seq, ts, msg_key,
       CASE WHEN was.seq IS NULL THEN if(deleted, NULL, 'insert')
            WHEN deleted THEN 'delete'
            WHEN was.symbol IS DISTINCT FROM symbol
              OR was.last_trade_price IS DISTINCT FROM last_trade_price
              OR was.position_qty IS DISTINCT FROM position_qty
              OR was.last_trade_time IS DISTINCT FROM last_trade_time THEN 'update'
       END AS change_type,
       was.last_trade_price AS old_price, was.position_qty AS old_qty,
       if(deleted, NULL, last_trade_price) AS new_price, if(deleted, NULL, position_qty) AS new_qty
FROM pairs
WHERE change_type IS NOT NULL
