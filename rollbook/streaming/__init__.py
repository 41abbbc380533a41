"""Structured Streaming: exactly-once batches, replay of stored logs and time-windowed joins."""
