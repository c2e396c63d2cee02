"""Feature engineering and next-bar forecasting for price series, built on Spark."""

__version__ = "0.1.0"
