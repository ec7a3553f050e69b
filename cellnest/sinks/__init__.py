"""Sinks: partitioned Parquet folders, catalog tables and message topics."""
