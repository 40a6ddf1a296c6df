"""Structured Streaming forms of the ingest and of running metrics."""
