"""Readers for the on-time tables and the raw yearly CSV lines."""
