"""Structured Streaming jobs over landed files, with checkpointed progress."""
