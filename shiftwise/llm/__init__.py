"""Operators for preparing language-model training data: deduplication, mixing, filtering, search and formatting."""
