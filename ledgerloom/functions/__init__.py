"""Column expressions for text, numbers and fiscal periods, using Spark's built-in functions."""
