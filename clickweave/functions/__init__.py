"""Column expressions, and small array helpers for code that runs inside tasks."""
