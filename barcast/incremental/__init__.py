"""Incrementally updated tables, used by both batch and streaming jobs."""
