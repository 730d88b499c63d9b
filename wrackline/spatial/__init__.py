"""Grid-based and distance-based spatial analysis of samples."""
