"""Spark pipelines for lead/lag analysis of prediction-market prices and coastal weather, starting from raw messages."""

__version__ = "0.1.0"
