"""Column expressions built only from Spark's own functions, so they run in generated code."""
