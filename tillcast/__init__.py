"""Weekly retail sales series, rolling backtests, model selection and forecasts on Apache Spark."""

__version__ = "0.1.0"
