"""Column expressions: market rules, UTC time arithmetic, number parsing and Avro."""
