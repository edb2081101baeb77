"""Ingest, store and analyse athletes' fitness activities at scale with PySpark."""

__version__ = "0.1.0"
