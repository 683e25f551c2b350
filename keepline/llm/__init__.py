"""Corpus preprocessing for language model training: filtering, deduplication, redaction and packing."""
