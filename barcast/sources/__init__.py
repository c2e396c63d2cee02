"""Readers and writers for input tables, CSV directories, job outputs and incremental tables."""
