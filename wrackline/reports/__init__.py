"""The seventeen standard reports and their chart tables."""
