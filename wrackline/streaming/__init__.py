"""Structured Streaming jobs over incoming CSV files and change messages."""
