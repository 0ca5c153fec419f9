"""Race-winner models and championship forecasts for multiple leagues, built on Spark."""

__version__ = "0.2.0"
