"""Structured Streaming jobs: scoring requests, transaction features, sessions."""
