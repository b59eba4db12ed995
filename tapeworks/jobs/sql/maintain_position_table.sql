SELECT * FROM read_holdings
