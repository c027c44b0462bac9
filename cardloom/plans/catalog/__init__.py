"""Rollups and entity links for browsing the catalog."""
