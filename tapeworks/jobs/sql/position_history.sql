SELECT msg_key, valid_from, valid_to, partition_no, seq, symbol, last_trade_price, position_qty
FROM position_versions
WHERE NOT deleted AND (valid_to IS NULL OR valid_to > valid_from)
