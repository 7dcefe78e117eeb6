"""Batch jobs that correct, compact, expire and summarise a stored event table."""
