"""Structured Streaming jobs that incrementally update published tables from micro-batches."""
