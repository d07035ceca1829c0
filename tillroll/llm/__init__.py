"""Preparing training text for language models: deduplication, scoring, mixing and packing."""
