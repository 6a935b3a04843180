"""Structured Streaming jobs over prediction uploads."""
