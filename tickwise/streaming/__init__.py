"""Structured Streaming jobs: event ingestion and incremental warehouse loads."""
