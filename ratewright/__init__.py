"""Build a validated, gap-filled daily star schema from hotel rate feeds with Apache Spark."""

__version__ = "0.1.0"
