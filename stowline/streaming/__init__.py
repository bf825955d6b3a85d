"""Structured Streaming jobs over message topics and change streams."""
