"""Spark jobs for airline on-time performance data and the run history of its reporting jobs."""

__version__ = "0.1.0"
