"""Batch transformations for the trading desk, as functions from DataFrames to a DataFrame."""
