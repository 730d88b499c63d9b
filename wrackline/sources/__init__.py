"""Readers and writers: Parquet, CSV, JDBC, versioned tables and scratch space."""
