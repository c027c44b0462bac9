"""Batch processing of logged catalog requests, and the indexes that support it."""
