"""Structured Streaming queries: the detail and count queries, their sinks and the two-query app."""
