"""Structured Streaming jobs: staging, check reports, current rows, freshness, ingestion."""
