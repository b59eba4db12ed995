-- The Avro body, in hex, of every record that a job writes. No field is null, so of a field's
-- three slots exactly one is set.
WITH records AS (
    SELECT 'trades' AS topic, partition_no, seq, ts, msg_key,
           [{text: symbol}, {number: price}, {text: buy_sell}, {whole: quantity}] AS fields
    FROM complete_trades
    UNION ALL
    SELECT 'positions', partition_no, seq, ts, msg_key,
           [{text: symbol}, {number: last_trade_price}, {whole: position_qty},
            {text: last_trade_time}]
    FROM positions
    WHERE NOT deleted AND symbol IS NOT NULL AND last_trade_price IS NOT NULL
      AND position_qty IS NOT NULL AND last_trade_time IS NOT NULL
    UNION ALL
    SELECT topic, partition_no, seq, ts, msg_key,
           [{text: symbol}, {number: price}, {text: buy_sell}, {whole: quantity}]
    FROM read_trades
    UNION ALL
    SELECT 'trades.stream.opportunities', t.partition_no, t.seq, t.ts, msg_key,
           [{text: t.symbol}, {number: last_trade_price}, {number: price}, {text: buy_sell},
            {whole: position_qty}]
    FROM read_trades t JOIN read_holdings USING (msg_key)
    UNION ALL
    SELECT 'prices', partition_no, seq, ts, msg_key, [{text: symbol}, {number: price}]
    FROM read_trades
    UNION ALL
    SELECT 'upgraded positions', partition_no, seq, ts, msg_key,
           [{text: symbol}, {number: last_trade_price}, {whole: position_qty},
            {text: last_trade_time}]
    FROM read_positions
    WHERE NOT deleted
)
SELECT * EXCLUDE (fields), lower(array_to_string(flatten([
    CASE WHEN isnan(f.number) THEN ['000000000000f87f']
         WHEN f.number IS NOT NULL
             THEN list_reverse(regexp_extract_all(hex(CAST(CAST(f.number AS BIT) AS BLOB)), '..'))
         ELSE flatten([
             [printf('%02x', (z >> s) % 128 + if(z >> s > 127, 128, 0))
              FOR s IN [0, 7, 14, 21, 28] IF s = 0 OR z >> s > 0]
             FOR z IN [if(n < 0, -2 * n - 1, 2 * n) FOR n IN [coalesce(strlen(f.text), f.whole)]]
         ]) || [coalesce(hex(f.text), '')]
    END
    FOR f IN fields
]), '')) AS body_hex
FROM records
