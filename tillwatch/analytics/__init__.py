"""Batch reports. Each function takes its input DataFrames and returns a result DataFrame."""
