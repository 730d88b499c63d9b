"""Build, validate, store and export the star schema."""
