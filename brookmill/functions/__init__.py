"""Column expressions and SQL functions built from native Spark expressions, with no Python UDFs."""
