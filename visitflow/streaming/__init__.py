"""Structured Streaming jobs over arriving drop files."""
