"""Structured Streaming jobs that keep rental results current as rows arrive."""
