"""Readers and writers for Parquet tables, XML directories, 7z archives, CSV exports and versioned tables."""
