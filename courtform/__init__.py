"""Tennis results, rankings, player form and match forecasts on Apache Spark."""

__version__ = "0.1.0"
