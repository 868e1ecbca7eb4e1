"""Scans and sinks: Parquet tables by path, report CSV files, and job storage."""
