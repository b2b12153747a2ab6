"""Structured Streaming ingest and incremental (per landing day) product merges."""
