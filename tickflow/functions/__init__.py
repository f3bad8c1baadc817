"""Column functions built from Spark built-in expressions."""
