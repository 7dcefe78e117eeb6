"""Pipelines that load the event table: request validation, topic ingestion and backfill."""
