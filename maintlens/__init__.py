"""Spark analytics for statistics maintenance across a fleet of database servers."""

__version__ = "0.1.0"
