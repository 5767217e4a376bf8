"""Structured Streaming jobs with restart-safe checkpoints."""
