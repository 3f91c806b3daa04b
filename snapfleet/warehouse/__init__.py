"""Snapshot and restore file-based tables in a Spark catalog."""
