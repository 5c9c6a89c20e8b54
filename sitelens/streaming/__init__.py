"""Incremental maintenance of the usable-scene table with Structured Streaming."""
