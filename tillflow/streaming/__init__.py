"""Structured Streaming jobs for ingestion and continuously updated tables."""
