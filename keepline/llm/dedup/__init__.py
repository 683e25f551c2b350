"""Deduplication of lines, passages, documents and embeddings."""
