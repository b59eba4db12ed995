SELECT * EXCLUDE (topic) FROM read_trades
