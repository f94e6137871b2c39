"""Column expressions for ad log fields, using only built-in Spark functions."""
