"""Structured Streaming jobs over submissions and export archives."""
