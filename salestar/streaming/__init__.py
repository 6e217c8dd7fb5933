"""Structured Streaming jobs over arriving drop files with exactly-once, batch-id keyed sinks."""
