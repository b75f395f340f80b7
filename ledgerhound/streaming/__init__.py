"""Structured Streaming jobs that incrementally update the monitoring tables."""
