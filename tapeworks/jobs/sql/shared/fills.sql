-- Trades of a known symbol with a usable price and a positive quantity.
SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
FROM trades
WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0 AND quantity > 0
