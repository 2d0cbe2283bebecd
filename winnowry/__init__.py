"""Clickstream, tabular prediction, sentiment and streaming text analytics on Apache Spark."""

__version__ = "0.1.0"
