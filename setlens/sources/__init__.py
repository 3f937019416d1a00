"""Readers: Parquet tables, raw text lines, tab-separated play logs and center files."""
