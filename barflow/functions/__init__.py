"""Column expressions: scalar functions, window functions and aggregates."""
