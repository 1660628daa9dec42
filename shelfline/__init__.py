"""Shelfline: retail sales and inventory analytics on Spark."""

__version__ = "0.1.0"
