"""Fixtures for the library tests."""

from support import scratch, spark

__all__ = ["scratch", "spark"]
