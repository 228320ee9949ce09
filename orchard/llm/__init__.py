"""Preparing training data for language models: scoring, de-duplicating, screening, mixing and formatting texts."""
