"""Models trained on the samples with Spark MLlib."""
