"""Structured Streaming ingest and running report sections."""
