"""Readers and writers: tick Parquet files, CSV outputs and snapshot tables."""
