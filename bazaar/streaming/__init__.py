"""Incremental ingestion of landed report files with Structured Streaming."""
