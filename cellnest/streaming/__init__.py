"""Structured Streaming jobs: progress and state live in checkpoints, sinks are exactly-once."""
