SELECT topic, partition_no, seq, ts, msg_key, symbol, price, buy_sell, quantity
FROM complete_trades t
WHERE seq >= (
    SELECT arg_max(next_seq, commit_id) FROM offset_commits
    WHERE app_name = 'router' AND partition_no = t.partition_no
)
