"""Column expressions: time grid, weather classes and rounding."""
