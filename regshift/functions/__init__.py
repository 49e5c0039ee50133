"""Column expressions: pure, JVM-side transforms of one or more columns."""
