"""Incremental review jobs on Structured Streaming."""
