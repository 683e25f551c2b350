"""PII detection and redaction using only SQL expressions."""
