"""Shared utilities for corpus operators: DataFrame helpers, array expressions, Arrow batches and graphs."""
