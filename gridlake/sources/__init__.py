"""Readers and writers: Parquet tables, the raw JSON layer and the curated layer."""
