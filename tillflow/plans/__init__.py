"""Batch jobs that read from storage locations and write tables."""
