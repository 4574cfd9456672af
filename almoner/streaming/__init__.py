"""Structured Streaming jobs that incrementally update the migrated tables as records arrive."""
