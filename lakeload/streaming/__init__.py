"""Incremental and continuous ingestion with Structured Streaming."""
