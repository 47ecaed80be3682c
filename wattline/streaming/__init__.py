"""Structured Streaming jobs: ingest into the partitioned table and running reports."""
