"""Structured Streaming jobs: landed files read incrementally, results published per batch."""
