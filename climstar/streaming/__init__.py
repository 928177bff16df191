"""Structured Streaming forms of the feed jobs."""
