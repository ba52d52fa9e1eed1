"""Structured Streaming jobs: feed posting, live figures, throttling and
the notification sweep. Each keeps its progress in a checkpoint and writes
idempotently, so a restart neither loses nor repeats output."""
