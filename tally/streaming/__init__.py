"""Structured Streaming jobs and the helpers that run them with checkpoints and idempotent sinks."""
