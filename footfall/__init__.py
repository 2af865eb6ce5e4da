"""Batch and streaming clickstream, advertising, login and order analytics on Apache Spark."""

__version__ = "0.1.0"
