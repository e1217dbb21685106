"""Spark jobs for co-occurrence-based movie recommendations."""

__version__ = "0.1.0"
