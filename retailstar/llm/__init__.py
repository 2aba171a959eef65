"""Preparation of language-model training text: filtering, deduplication, extraction and packing."""
