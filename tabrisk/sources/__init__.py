"""Readers and sinks: Parquet tables, header CSV exports and JSON bodies."""
