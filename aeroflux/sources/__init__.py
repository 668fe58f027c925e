"""Readers of the input tables and raw files."""
