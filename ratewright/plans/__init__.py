"""Batch jobs: ingest, model build, fact refresh and repair, export, and the full pipeline run."""
