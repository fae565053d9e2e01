"""Column expressions used by the operators; all built-in, JVM-side Spark functions."""
