"""Structured Streaming ingest and deduplication."""
