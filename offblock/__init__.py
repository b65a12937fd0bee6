"""Spark pipelines for departure delays, from raw flight records to tuned and monitored models."""

__version__ = "0.1.0"
