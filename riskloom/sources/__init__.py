"""Readers for tables, delivered files and saved models, and writers for job outputs."""
