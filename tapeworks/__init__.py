"""Batch and streaming Spark jobs for the keyed message logs of a trading desk."""

__version__ = "0.1.0"
