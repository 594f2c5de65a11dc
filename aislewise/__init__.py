"""Behaviour analytics for an online shop, written as PySpark jobs."""

__version__ = "0.1.0"
