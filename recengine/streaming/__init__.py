"""Structured Streaming versions of the ingest and statistics jobs."""
