"""Structured Streaming jobs: run status from the batch runner's log, and
annotation of newly arriving sample rows."""
