"""Store-sales forecasting on Spark: ingestion, feature tables, a feature store and models."""

__version__ = "0.1.0"
