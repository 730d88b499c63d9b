"""Exact and approximate (sketch-based) column profiling for raw tables."""
