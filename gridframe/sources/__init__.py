"""Readers and writers for Parquet tables, case files, result folders and persisted tables."""
