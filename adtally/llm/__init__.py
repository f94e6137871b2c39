"""Text corpus preparation for language-model training: extraction, filtering, deduplication, privacy and packing.

Nothing else in the library depends on this package.
"""
