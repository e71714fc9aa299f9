"""Structured Streaming jobs: notifications, trip rows and landing folders."""
