"""Column expressions for time conversion, exact comparison, sample statistics and strict JSON."""
