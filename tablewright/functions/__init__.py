"""Column expressions: strict parsers, type inference and small helpers."""
