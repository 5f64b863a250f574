"""Structured Streaming jobs: delivered feed lines processed as they arrive."""
