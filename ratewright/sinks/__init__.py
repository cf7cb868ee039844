"""Parquet tables with overwrite, upsert and append support, and their storage layout."""
