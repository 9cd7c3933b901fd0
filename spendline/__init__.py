"""Per-user spend analytics on Apache Spark: ingestion, rollups, range queries and monitoring."""

__version__ = "0.1.0"
