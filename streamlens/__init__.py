"""Streaming analytics on Spark: operators and jobs for topic records,
landed files, event-time windows, deduplication, stream joins, keyed
current-state tables and stream monitoring."""

__version__ = "0.1.0"
