"""Readers and writers for raw files, input tables, text output and versioned tables."""
