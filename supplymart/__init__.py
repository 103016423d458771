"""Spark analytics for medical-supply distribution: loads raw CSV files into a risk-scored star schema."""

__version__ = "0.1.0"
