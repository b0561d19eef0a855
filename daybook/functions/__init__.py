"""Column expressions for timestamps, monetary amounts, payment rules and CSV records."""
