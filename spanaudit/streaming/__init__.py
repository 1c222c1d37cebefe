"""Restartable Structured Streaming jobs over the span and audit topics."""
