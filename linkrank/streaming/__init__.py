"""Structured Streaming jobs: the link-change feed and the live run-time
report."""
