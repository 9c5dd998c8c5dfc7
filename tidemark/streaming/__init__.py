"""File-arrival flows as restartable Structured Streaming jobs (checkpointed, exactly-once outputs)."""
