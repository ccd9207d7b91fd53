"""Structured Streaming jobs: payload ingestion and port tagging."""
