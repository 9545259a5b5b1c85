"""Column expressions for timestamps, monetary amounts and statistics."""
