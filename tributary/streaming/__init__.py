"""Structured Streaming pipelines that write to persistent tables."""
