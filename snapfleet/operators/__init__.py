"""Queries over a `Fleet` that return DataFrames without modifying any repository."""
