"""Detailed analyses beyond the standard reports: units are analyzed separately and locations are weighted equally."""
