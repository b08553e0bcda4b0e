"""Column expressions based on built-in Spark functions, usable in batch and streaming queries."""
