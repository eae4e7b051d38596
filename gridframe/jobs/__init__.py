"""Batch jobs that read raw input files and write tables or result folders."""
