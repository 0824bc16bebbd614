"""Streaming ingest, stored tables and analytics for page-creation events, on Apache Spark."""

__version__ = "0.1.0"
