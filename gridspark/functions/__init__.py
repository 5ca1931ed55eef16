"""Column expressions: rounding, name keys, scoring rules."""
