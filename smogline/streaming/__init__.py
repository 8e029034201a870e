"""Structured Streaming jobs that keep the monitoring results current as readings land."""
