"""Readers and writers for input tables, landed JSON, CSV, the Parquet data lake and published tables."""
