"""Change data capture, replication and request serving for business records on Apache Spark."""

__version__ = "0.3.0"
