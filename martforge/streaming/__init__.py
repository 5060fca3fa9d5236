"""Structured Streaming jobs over the retail order feed."""
