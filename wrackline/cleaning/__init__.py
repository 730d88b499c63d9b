"""Cleaning rules for samples, and audits of their effect on the data."""
