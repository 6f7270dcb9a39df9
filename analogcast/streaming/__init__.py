"""Structured Streaming jobs over landed live-feed snapshots."""
