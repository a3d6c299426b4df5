"""Predict which bank customers will buy a credit product next month, using Apache Spark."""

__version__ = "0.1.0"
