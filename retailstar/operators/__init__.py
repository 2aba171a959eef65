"""Reusable DataFrame operators: versions, dense keys, upserts and lookups."""
