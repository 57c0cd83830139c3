"""Readers and writers: Parquet tables, delivered CSV files, report sinks."""
