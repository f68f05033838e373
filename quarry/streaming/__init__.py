"""Structured Streaming jobs: file streams in, checkpointed state, exactly-once sinks."""
