"""Cleaning, reporting and binary classification of tabular feeds on Apache Spark."""

__version__ = "0.1.0"
