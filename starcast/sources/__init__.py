"""Readers for the typed Parquet tables and for the delimited text archive."""
