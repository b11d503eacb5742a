"""Spark jobs that collect, enrich, clean, warehouse and profile marketplace product listings."""

__version__ = "0.1.0"
