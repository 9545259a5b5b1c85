"""Spark jobs for card-fraud feature engineering, training, scoring and monitoring."""

__version__ = "0.1.0"
