"""Structured Streaming jobs that keep running results over appended rows."""
