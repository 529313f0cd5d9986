"""Readers and writers: Parquet tables, JSON Lines, the raw JSON feed and CSV exports."""
