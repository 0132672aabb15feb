"""Structured Streaming jobs: live dwell state, change feed, quarantine and footfall."""
