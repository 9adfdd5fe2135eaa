"""Energy, cost and carbon analytics for a portfolio of buildings, on Spark."""

__version__ = "0.1.0"
