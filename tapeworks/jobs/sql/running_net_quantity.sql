SELECT partition_no, seq, msg_key,
       CAST(sum(if(buy_sell = 'B', quantity, 0)) OVER so_far AS BIGINT) AS bought_qty,
       CAST(sum(if(buy_sell = 'B', 0, quantity)) OVER so_far AS BIGINT) AS sold_qty,
       bought_qty - sold_qty AS net_qty
FROM keyed_trades
WHERE quantity > 0
WINDOW so_far AS (PARTITION BY msg_key ORDER BY seq, partition_no)
