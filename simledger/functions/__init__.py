"""Column expressions and ordered-fold helpers."""
