"""Structured Streaming queries of the ingest and the hourly results."""
