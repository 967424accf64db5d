"""Sinks: replay-safe Parquet folders and warehouse (JDBC) tables."""
