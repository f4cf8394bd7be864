"""Structured Streaming jobs that keep warehouse aggregates current as raw rows arrive."""
