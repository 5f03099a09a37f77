"""Corpus preparation for language-model training: filters, near-duplicates, mixing, sharding and counts."""
