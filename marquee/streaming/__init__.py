"""Structured Streaming jobs with checkpointed state and idempotent micro-batch output."""
