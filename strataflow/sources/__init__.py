"""Readers: delimited landing files, text, JSON, Parquet and file inventories."""
