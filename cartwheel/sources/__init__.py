"""Schemas, readers and writers for raw extracts, CSV files and stored tables."""
