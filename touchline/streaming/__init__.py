"""Restartable Structured Streaming jobs over incoming files and device feeds."""
