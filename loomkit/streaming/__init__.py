"""Structured Streaming jobs: checkpointed state, exactly-once sinks and
restart-safe progress."""
