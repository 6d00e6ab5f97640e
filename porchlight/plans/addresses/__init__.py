"""Ingestion, validation and search seed generation for the master address table."""
