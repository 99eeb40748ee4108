"""Structured Streaming jobs over a landing folder of delivered monthly files."""

__all__ = []
