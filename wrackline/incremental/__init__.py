"""Incrementally update stored tables from the change feed."""
