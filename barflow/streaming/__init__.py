"""Structured Streaming jobs that update tables incrementally, using the same operators as the batch jobs."""
