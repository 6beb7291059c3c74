"""Flatcast: clean, price and forecast flat resales on Spark."""

__version__ = "0.1.0"
