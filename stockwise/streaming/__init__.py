"""Structured Streaming jobs: the product change stream."""
