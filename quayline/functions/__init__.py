"""Column-level helpers built from Spark SQL functions (no Python per row)."""
