"""Overall Equipment Effectiveness (OEE) analytics for factory data, on Spark."""

__version__ = "0.1.0"
