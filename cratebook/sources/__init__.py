"""Batch and streaming readers for source files and raw Parquet tables."""
