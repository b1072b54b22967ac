"""Structured Streaming jobs over the tick, bar and request feeds."""
