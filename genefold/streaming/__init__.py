"""Structured Streaming variants of the landing jobs (incremental, checkpointed, restartable)."""
