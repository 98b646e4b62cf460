"""Structured Streaming queries over the click topic: counts, dedup, archive, sinks."""
