"""Readers and writers for source tables, name lists, dataset files and stored tables."""
