"""Batch jobs over the playlist tables."""
