"""Column expressions and related scalar helpers."""
