"""Streaming loader and scorer, and their exactly-once table sinks."""
