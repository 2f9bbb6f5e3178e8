"""Sinks: the layered Parquet warehouse the pipeline writes to."""
