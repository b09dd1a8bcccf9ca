"""Structured Streaming jobs over the posting and report topics."""
