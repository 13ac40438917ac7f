"""Data quality: validation, source audits and order snapshot diffs."""
