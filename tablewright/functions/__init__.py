"""Column expressions, all composed of built-in Spark functions."""
