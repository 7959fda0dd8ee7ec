"""Structured Streaming jobs: file and table streams, triggers, layered loads."""
