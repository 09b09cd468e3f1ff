"""Generic DataFrame operators with no experiment-specific logic."""
