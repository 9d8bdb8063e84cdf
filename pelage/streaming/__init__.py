"""Incremental jobs: Structured Streaming reads with declared schemas,
checkpointed progress, and idempotent upserts into change-log tables."""
