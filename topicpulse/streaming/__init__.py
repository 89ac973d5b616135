"""Continuous ingest of landed report files with Structured Streaming."""
