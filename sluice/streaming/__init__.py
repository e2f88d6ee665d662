"""Continuous file ingestion with Structured Streaming."""
