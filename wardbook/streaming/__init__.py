"""Structured Streaming jobs over the staging feed."""
