"""Structured Streaming versions of the feed and topic jobs."""
