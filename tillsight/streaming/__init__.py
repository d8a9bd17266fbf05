"""Structured Streaming jobs that update tables as invoice lines and stock counts arrive."""
