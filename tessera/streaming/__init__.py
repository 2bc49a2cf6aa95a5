"""Structured Streaming versions of the feed, relay and upload jobs."""
