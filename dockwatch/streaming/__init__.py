"""Structured Streaming jobs that keep the tables current as polls land."""
