-- Trades with no null column and a usable price.
SELECT * FROM keyed_trades WHERE isfinite(price) AND price > 0
