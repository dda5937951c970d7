"""Readers and parsers of the input tables and files."""
