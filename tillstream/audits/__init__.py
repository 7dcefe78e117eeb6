"""Audits of event delivery, ingestion and data quality."""
