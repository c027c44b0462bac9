"""Publish cards to the catalog's serving table."""
