"""Ingestion of CSV deliveries of samples and species estimates."""
