"""Readers and writers for input tables, stored tables and CSV files."""
