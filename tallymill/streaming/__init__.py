"""Structured Streaming jobs that update outputs incrementally and resume exactly where they stopped."""
