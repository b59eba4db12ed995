WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(price AS DOUBLE)) THEN TRY_CAST(price AS DOUBLE)
           END AS amount,
           CASE WHEN regexp_full_match(quantity, ' *[+-]?\d+ *') THEN TRY_CAST(quantity AS INTEGER)
           END AS units
    FROM trade_drafts
)
SELECT draft_id, ts, msg_key, symbol, amount AS price, buy_sell, units AS quantity,
       CASE WHEN symbol IS NULL THEN 'missing:symbol'
            WHEN parsed.price IS NULL THEN 'missing:price'
            WHEN amount IS NULL THEN 'invalid:price'
            WHEN buy_sell IS NULL THEN 'missing:buy_sell'
            WHEN parsed.quantity IS NULL THEN 'missing:quantity'
            WHEN units IS NULL THEN 'invalid:quantity'
       END AS error
FROM parsed
