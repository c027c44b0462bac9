"""Ingestion of exports into the raw zone, and inspection of the raw files."""
