"""Structured Streaming jobs: a continuously updated report and continuous download loads."""
