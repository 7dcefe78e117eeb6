"""Data sources and sinks: topics, event tables, logs and result tables."""
