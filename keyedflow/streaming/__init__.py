"""Structured Streaming forms of the jobs, with checkpointed progress."""
