"""Structured Streaming stages and the chained pipeline."""
