"""Spark jobs that turn a game store's crawled catalog and reviews into tables, maps and reports."""

__version__ = "0.1.0"
