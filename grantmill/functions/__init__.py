"""Column expressions for parsing raw source values. All of them run natively in the JVM."""
