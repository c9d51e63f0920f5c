"""Sinks: Parquet and CSV datasets, JSON document collections and incrementally updated tables."""
