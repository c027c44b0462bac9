"""Readers for input tables, archives, raw CSV files and #-delimited text."""
