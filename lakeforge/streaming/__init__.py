"""Structured Streaming jobs: restartable queries with bounded state."""
