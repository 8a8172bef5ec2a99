"""Spark pipelines that build features, models and signals from landed market price feeds."""

__version__ = "0.1.0"
