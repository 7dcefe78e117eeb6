"""Validate, ingest, maintain and analyse e-commerce events with Apache Spark."""

__version__ = "0.1.0"
