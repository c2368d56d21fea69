"""Spark jobs that generate product recommendations from co-purchase data."""

__version__ = "0.1.0"
