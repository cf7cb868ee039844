"""Data quality checks, feed profiling, quarantine triage and property list cleanup."""
