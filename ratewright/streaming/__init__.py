"""Structured Streaming jobs.

Each job stores its checkpoint and output in one directory, and ``start`` accepts streaming
DataFrames from any source. No job uses a watermark, because rates and corrections must be applied
however late they arrive. Every sink is idempotent under batch replay.
"""
