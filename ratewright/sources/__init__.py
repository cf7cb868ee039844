"""Readers for vendor files and stored tables, and the adapters that normalise the feeds."""
