"""Column expressions for dates, timestamps, identifiers and amounts."""
