"""Column expressions for parsing, time arithmetic and geometry, all evaluated in the JVM."""
