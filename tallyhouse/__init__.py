"""Tested warehouse marts, live event metrics and data-quality monitoring on Apache Spark."""

__version__ = "0.1.0"
