"""Data sources and sinks: input tables, topics, offsets and output tables."""
