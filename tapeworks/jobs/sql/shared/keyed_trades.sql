-- Trades with no null column.
SELECT * FROM complete_trades WHERE msg_key IS NOT NULL
