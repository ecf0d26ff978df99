"""Batch and streaming analytics for an online shop's event log, on Apache Spark."""

__version__ = "0.1.0"
