"""Collect, clean, store, aggregate and monitor buy/sell price quotes with Apache Spark."""

__version__ = "0.1.0"
