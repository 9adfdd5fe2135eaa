"""Streaming jobs that incrementally update tables as readings and tickets arrive."""
