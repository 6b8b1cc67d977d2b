"""Structured Streaming jobs: the scan consumer, the changed-bag stream, live reports and publishing."""
