"""Spark jobs that turn a shop's spreadsheet exports into clean, typed sales tables."""

__version__ = "0.1.0"
