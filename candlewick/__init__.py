"""Daily market bars, technical indicators and short-term forecasts on Apache Spark."""

__version__ = "0.1.0"
