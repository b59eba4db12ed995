SELECT * FROM read_positions
