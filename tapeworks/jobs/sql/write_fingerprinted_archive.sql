SELECT record_name AS record_type, partition_no, seq, ts, msg_key,
       'c301' || lower(fingerprint) || body_hex AS payload_hex
FROM encoded_records
JOIN schema_fingerprints ON schema_id = MAP {'trades': 1, 'positions': 2}[topic]
