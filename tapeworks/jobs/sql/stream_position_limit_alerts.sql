SELECT partition_no, seq, ts, msg_key, if(above, 'breach', 'clear') AS alert,
       if(deleted, NULL, position_qty) AS position_qty
FROM (
    SELECT *, NOT deleted AND abs(CAST(position_qty AS BIGINT)) > 10000 AS above
    FROM positions
    WHERE msg_key IS NOT NULL AND (deleted OR position_qty IS NOT NULL)
)
QUALIFY above <> lag(above, 1, false) OVER (PARTITION BY msg_key ORDER BY seq, partition_no)
