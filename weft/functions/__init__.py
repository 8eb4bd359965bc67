"""Column expressions. Everything here stays inside Spark's code generation."""
