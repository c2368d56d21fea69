"""Readers and writers: Parquet tables, text files, CSV exports and versioned tables."""
