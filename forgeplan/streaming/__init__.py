"""Incremental jobs over the tag stream (Structured Streaming)."""
