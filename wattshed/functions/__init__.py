"""Column expressions for calendar attributes, energy formulas and null-safe statistics."""
