"""Readers for Parquet tables, JSON order files, CSV files, text and in-memory records."""
