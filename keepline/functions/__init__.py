"""Column expressions for arithmetic, dates, business rules and CSV parsing."""
