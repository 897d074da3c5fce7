"""Structured Streaming jobs over arriving sell-out files."""
