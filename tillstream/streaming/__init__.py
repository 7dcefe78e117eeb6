"""Structured Streaming sinks, and jobs that incrementally update result tables from the topic."""
