"""Column expressions for delimited lines and their cells."""
