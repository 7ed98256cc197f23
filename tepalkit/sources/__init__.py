"""Readers and writers for Parquet tables, CSV files, small JSON documents and published tables."""
