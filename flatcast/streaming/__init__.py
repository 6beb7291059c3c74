"""Structured Streaming jobs, their source topics and their sinks."""
