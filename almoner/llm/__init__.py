"""Corpus preparation for language-model training: extraction, filtering, deduplication, mixing.

Nothing else in the library depends on this package.
"""
