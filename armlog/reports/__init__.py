"""Read-only tables and reports over the log."""
