"""Readers and writers for Parquet tables, text formats and mutable tables."""
