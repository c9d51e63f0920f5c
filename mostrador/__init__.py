"""Retail analytics on Apache Spark, from the stores' raw files to reports, documents, live tables and models."""

__version__ = "2.0.0"
