"""Structured Streaming jobs over delivered admission files."""
