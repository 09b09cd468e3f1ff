"""Batch jobs that download, validate and maintain datasets."""
