"""Spark jobs for data-quality auditing and star-schema warehousing of retail data."""

__version__ = "0.1.0"
