"""Generic DataFrame operators with no employee-specific logic."""
