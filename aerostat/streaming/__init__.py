"""Structured Streaming jobs and incremental batch jobs over arriving files."""
