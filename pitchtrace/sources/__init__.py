"""Readers and writers for raw input files, their JSON formats, and Parquet tables."""
