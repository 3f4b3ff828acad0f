"""Structured Streaming jobs that keep the published tables current."""
