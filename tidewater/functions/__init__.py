"""Column expressions built only from Spark's JVM functions (no Python per row)."""
