"""Structured Streaming monitors for incoming case files, result files and solver output."""
