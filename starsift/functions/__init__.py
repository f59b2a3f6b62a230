"""Column expressions composed entirely of built-in Spark functions."""
