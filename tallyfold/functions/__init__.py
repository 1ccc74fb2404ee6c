"""Column expressions and executor-side helpers for converting between Arrow and NumPy."""
