"""Tokenization and training sequence packing."""
