"""Readers and writers for tables, CSV and JSON files, text archives and versioned tables."""
