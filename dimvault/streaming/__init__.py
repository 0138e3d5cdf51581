"""Structured Streaming jobs: the dimension and fact loads fed from staging streams."""
