SELECT archive_id, ts, msg_key, w.record_name AS record_type, symbol, price,
       last_trade_price AS position_price, buy_sell, quantity, position_qty AS position_quantity,
       last_trade_time
FROM record_archive
JOIN wire_records ON value_hex = hex(payload)
JOIN schema_fingerprints w ON value_hex[:20] = 'C301' || w.fingerprint
JOIN schema_fingerprints r ON r.record_name = w.record_name AND r.schema_id BETWEEN 1 AND 4
JOIN schema_fits f ON f.schema_id = w.schema_id AND f.reader_id = r.schema_id
