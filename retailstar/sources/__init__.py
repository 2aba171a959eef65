"""Readers for the source tables, uploaded files and the run log."""
